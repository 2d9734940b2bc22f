"""Replacement of personal data by surrogates of the same kind.

Every detected entity gets a replacement derived from a secret key, so that one
entity has one surrogate in all documents and the original cannot be found
without the key.  Names keep their gender and script, numbers their grouping
and check digit, all entities their letter case.  Surrogates are checked against each
other and against the originals of the corpus; entities that collide get
their next candidate.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.llm import given_names
from jobmart.llm.frames import stored

# Texts with an entity off its first candidate up to which their list is broadcast.
BROADCAST_TEXTS = 50_000

# The pool of surrogates for given names, by gender and script.
GIVEN_NAMES = {
    ("f", "latin"): "Alice Anna Barbara Carmen Claire Elena Emily Emma Hannah Helen Isabel Julia Laura Louise "
                    "Lucia Margaret Maria Marie Martha Nina Olivia Petra Sarah Sophie Teresa Ursula".split(),
    ("m", "latin"): "Albert Andreas Carlos Daniel David Edward Felix Frank George Henry Hugo James Javier John "
                    "Lucas Martin Michael Oscar Paul Peter Philip Robert Simon Thomas Victor Walter".split(),
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Ирина Лариса Мария Надежда Ольга Светлана Татьяна".split(),
    ("m", "cyrillic"): "Алексей Борис Виктор Григорий Дмитрий Иван Константин Михаил Николай Павел Сергей Юрий".split(),
    ("f", "greek"): "Αθηνά Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Ζωή Κατερίνα Μαρία Σοφία".split(),
    ("m", "greek"): "Αλέξανδρος Ανδρέας Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παύλος Πέτρος Σπύρος".split(),
}
SYLLABLES = {
    "latin": "bar bel cor dan del far gan hal ker lan lin mar mel nor pel ran sel tor val wen".split(),
    "cyrillic": "бар вел гор дан зор кар лен мар нов рад сел тор".split(),
    "greek": "βαλ γαρ δαν καλ λεν μαρ νικ παλ ραν σελ τορ χαρ".split(),
}
SURNAME_END = {"latin": "er", "cyrillic": "енко", "greek": "ίδης"}
# Forms of address that announce a name, with its gender ("" when they do not tell).
TITLES = {"Mr": "m", "Mister": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "г-н": "m", "κ": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f",
          "г-жа": "f", "κα": "f", "Dr": "", "Prof": ""}

_GENDER = ({name.casefold(): "f" for name in given_names.FEMALE} | {name.casefold(): "m" for name in given_names.MALE}
           | {name.casefold(): gender for (gender, _), names in GIVEN_NAMES.items() for name in names})
_NAME = r"[^\W\d_a-zà-öø-ÿа-яα-ω][^\W\d_]+(?:-[^\W\d_]+)*"
_TITLE = "|".join(sorted(map(re.escape, TITLES), key=len, reverse=True))
_TITLED = re.compile(rf"\b(?P<title>{_TITLE})\b\.?[ ]+(?P<names>{_NAME}(?:[ ]{_NAME})?)")
# Two names in a row, an initial between them or not; the second may begin the next pair.
_PAIR = re.compile(rf"(?<![\w-])(?P<given>{_NAME})(?=[ ](?:[^\W\d_]\.[ ])?(?P<family>{_NAME}))")
# Signs, as of mark-up, may stand between the groups of a telephone number.
_GAP = r"[^\w\n]{1,8}"
# Earlier kinds win where two overlap.
PATTERNS = {
    "secret": re.compile(r"(?i)(?:token|secret|password|passwd|api[_-]?key)\W{1,5}([\w+/=.-]{8,})|\b([0-9a-f]{32,})\b"),
    "email": re.compile(r"[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}"),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "card": re.compile(r"(?<![\w.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\w])"
                       r"|(?<![\w.])\d{4}([ -])\d{6}\2\d{4,5}(?!\w)"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    "phone": re.compile(rf"(?<!\w)(?:\+\d{{1,3}}{_GAP})?\(?\d{{3}}\)?{_GAP}\d{{3}}[^\w\n]{{1,6}}\d{{4}}(?!\w)"
                        r"|(?<!\w)\+\d(?:[ /().-]{0,2}\d){7,13}(?!\w)"
                        # National numbers: pairs of digits, an area code and the rest, and nine digits in groups.
                        r"|(?<![\w.,+-])0[1-9]([ .-]?)\d{2}(?:\1\d{2}){3}(?!\w)"
                        r"|(?<![\w.,+-])(?=(?:[ /()-]{0,3}\d){9,13}(?!\w))\(?0[1-9]?\d{1,4}\)?[ /-]{1,3}\d{3,9}(?:[ -]\d{2,6}){0,3}(?!\w)"
                        r"|(?<![\w.,+-])(?:[6-9]\d{2}([ -])\d{3}\2\d{3}|[89]\d \d{3} \d{2} \d{2}|[6-9]\d{2} \d{2} \d{2} \d{2})(?![\w]|[ ,.-]\d)"),
    "id": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
}
_MAY_MATCH = re.compile(r"@|\d{2}|\d\.\d|(?i:token|secret|passw|api.?key)")


def script(name: str) -> str:
    """Script of a name's first letter: latin unless it is Greek or Cyrillic."""
    code = ord(name[0])
    return "greek" if 0x370 <= code < 0x400 else "cyrillic" if 0x400 <= code < 0x530 else "latin"


def canonical(kind: str, mention: str) -> str:
    """What all mentions of one entity have in common: digits of a number, letters without case."""
    if kind in ("card", "phone", "id"):
        return re.sub(r"\D", "", mention)
    return mention.replace(" ", "").casefold() if kind == "iban" else mention.casefold()


def usual_gender(name: str) -> str:
    """Gender of a given name by the name alone: as listed, else by its ending."""
    first = name.casefold().split("-")[0]
    return _GENDER.get(first) or ("f" if first[-1] in "aeаяαη" else "m")


def find(text: str) -> list[tuple[int, int, str, str]]:
    """Entities of a text as (start, end, kind, said), in order and without overlap.

    Names have the kinds ``given:<usual gender>:<script>`` and
    ``family:<script>``; ``said`` is the gender that a form of address tells.
    """
    found: list[tuple[int, int, str, str]] = []

    def add(start: int, end: int, kind: str, said: str = "") -> None:
        if start >= 0 and all(end <= s or start >= e for s, e, *_ in found):
            found.append((start, end, kind, said))

    def add_given(start: int, name: str, said: str = "") -> None:
        add(start, start + len(name), f"given:{usual_gender(name)}:{script(name)}", said)

    if _MAY_MATCH.search(text):
        for kind, pattern in PATTERNS.items():
            for match in pattern.finditer(text):
                group = next((i for i in (1, 2) if kind == "secret" and match[i]), 0)
                if kind == "secret" and not any(c.isdigit() for c in match[group]):
                    continue  # a word, not a credential
                add(*match.span(group), kind)
    for match in _TITLED.finditer(text):
        start = match.start("names")
        parts = match["names"].split(" ")
        if len(parts) == 2:
            add_given(start, parts[0], TITLES[match["title"]])
            start += len(parts[0]) + 1
        add(start, start + len(parts[-1]), f"family:{script(parts[-1])}")
    for match in _PAIR.finditer(text):
        if match["given"].casefold().split("-")[0] in _GENDER:
            add_given(match.start("given"), match["given"])
            add(*match.span("family"), f"family:{script(match['family'])}")
    return sorted(found)


def _numbers(key: bytes, *parts: object) -> Callable[[int], int]:
    """Endless keyed choices: each call gives a number below its argument."""
    seed = "\x1f".join(map(str, parts)).encode("utf-8", "replace")
    value, block = 0, 0

    def choose(below: int) -> int:
        nonlocal value, block
        if value < 1 << 32:
            value = int.from_bytes(hmac.digest(key, seed + block.to_bytes(4, "big"), hashlib.sha256), "big")
            block += 1
        value, chosen = divmod(value, below)
        return chosen

    return choose


def _check_digit(digits: str) -> str:
    """Luhn digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _like(text: str, choose: Callable[[int], int], letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Another digit for each digit and another letter for each letter."""
    return "".join(str(choose(10)) if c.isdigit() else letters[choose(len(letters))] if c.isalpha() else c for c in text)


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """Candidate number ``attempt`` for the replacement of a canonical entity, itself canonical."""
    choose = _numbers(key, kind, entity, attempt)
    kind, *more = kind.split(":")
    if kind == "given":
        pool = GIVEN_NAMES[more[-1] if len(more) > 2 else more[0], more[1]]
        return "-".join(pool[choose(len(pool))] for _ in range(1 + (attempt > 2) + attempt // 20)).casefold()
    if kind == "family":
        parts = SYLLABLES[more[0]]
        return "".join(parts[choose(len(parts))] for _ in range(3 + attempt // 3)) + SURNAME_END[more[0]]
    if kind == "email":
        user, domain = entity.rsplit("@", 1)
        host = _numbers(key, "domain", domain)
        extra = str(choose(10 ** attempt)) if attempt else ""
        return f"{_like(user, choose)}{extra}@{''.join(SYLLABLES['latin'][host(20)] for _ in range(4))}.example"
    if kind == "ip":
        return ".".join(str(1 + choose(254)) for _ in range(4))
    if kind == "card":
        valid = _check_digit(entity[:-1]) == entity[-1]
        body = _like(entity[:-1], choose)
        return body + (_check_digit(body) if valid else str(choose(10)))
    if kind == "phone":
        return entity[0] + _like(entity[1:], choose)
    if kind == "iban":
        body = _like(entity[4:], choose)
        number = "".join(str(int(c, 36)) for c in body + entity[:2])
        return f"{entity[:2]}{98 - int(number + '00') % 97:02}{body}"
    return _like(entity, choose, "abcdef" if re.fullmatch("[0-9a-f]+", entity) else "abcdefghijklmnopqrstuvwxyz")


def render(replacement: str, mention: str, kind: str) -> str:
    """A canonical surrogate in the mention's letter case and grouping."""
    if kind in ("card", "phone", "id", "iban"):
        rest = iter(replacement)
        replacement = "".join(next(rest) if c.isalnum() else c for c in mention)
    if mention.isupper():
        return replacement.upper()
    return replacement.title() if kind[:5] in ("given", "famil") and mention[0].isupper() else replacement


def replace(text: str, key: bytes, moved: dict[tuple[str, str], tuple[str, int]]) -> str:
    """The text with all entities replaced; ``moved`` has kind and attempt of those not on their first candidate."""
    out, done = [], 0
    for start, end, kind, _ in find(text):
        mention = text[start:end]
        entity = canonical(kind, mention)
        settled, attempt = moved.get((kind, entity), (kind, 0))
        out += text[done:start], render(surrogate(key, settled, entity, attempt), mention, kind)
        done = end
    return "".join(out) + text[done:]


def settle(entities: DataFrame, key: bytes) -> DataFrame:
    """Give every entity (``kind``, ``entity``) an ``attempt`` whose surrogate no other entity has or is.

    Of entities with one surrogate, the one that was there first keeps it, then the smallest.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            made = [surrogate(key, kind, entity, attempt) for kind, entity, attempt in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())],
                                             ["kind", "entity", "attempt", "surrogate"])

    # Given names of either gender share one space of surrogates.
    sort = F.substring_index("kind", ":", 1)
    originals = entities.select(sort.alias("sort"), F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
    table = entities.select("kind", "entity", F.lit(0).alias("attempt"))
    while True:
        made = table.mapInArrow(propose, "kind string, entity string, attempt int, surrogate string")
        place = F.row_number().over(Window.partitionBy("sort", "surrogate").orderBy("attempt", "entity", "kind"))
        checked = stored(made.withColumn("sort", sort).withColumn("place", place).join(originals, ["sort", "surrogate"], "left")
                         .select("kind", "entity", "attempt", ((F.col("place") > 1) | F.col("real").isNotNull()).alias("taken")),
                         "surrogates")
        table = checked.select("kind", "entity", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))
        if checked.where("taken").isEmpty():
            return table


def session_key(spark: SparkSession) -> bytes:
    """The key set in ``spark.jobmart.surrogate.key``, which keeps surrogates the same from run to run.

    Without one, a random key is made and never stored, so nobody can rebuild the surrogates.
    """
    key = spark.conf.get("spark.jobmart.surrogate.key", None)
    return key.encode() if key else secrets.token_bytes(32)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by surrogates; all other columns are unchanged.

    Finds e-mail and IP addresses, telephone, card, account and identity
    numbers, credentials, and names after a form of address or with a common
    given name.  A given name has one gender everywhere: the one that most forms
    of address tell, else the usual one.  Equal entities get equal surrogates and different ones
    different surrogates across all rows.  Null and empty texts stay as they
    are, repeated rows stay repeated, and an empty input gives an empty result.
    """
    at = docs.columns.index("text")

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(mark, kind, canonical(kind, text[start:end]), said)
                    for mark, text in zip(*(c.to_pylist() for c in batch.columns)) for start, end, kind, said in find(text)}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                              enumerate((pa.int64(), pa.string(), pa.string(), pa.string()))],
                                             ["mark", "kind", "entity", "said"])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, moved in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                settled = {(m["kind"], m["entity"]): (m["settled"], m["attempt"]) for m in moved or ()}
                texts.append(text and replace(text, key, settled))
            columns = [*batch.columns[:-1]]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    mentions = stored(docs.where("text is not null").select(F.xxhash64("text").alias("mark"), "text")
                      .mapInArrow(detect, "mark bigint, kind string, entity string, said string"), "mentions")
    # A name that forms of address give another gender than its usual one has that gender as a fourth part of its kind.
    votes = F.sum(F.when(F.col("said") == "m", 1).when(F.col("said") == "f", -1).otherwise(0))
    told = F.when(F.col("votes") > 0, "m").when(F.col("votes") < 0, "f")
    entities = (mentions.groupBy("kind", "entity").agg(votes.alias("votes"))
                .select(F.when(told != F.split("kind", ":")[1], F.concat_ws(":", "kind", told))
                        .otherwise(F.col("kind")).alias("kind"), "entity"))
    moved = (settle(entities, key).withColumnRenamed("kind", "settled")
             .withColumn("kind", F.regexp_replace("settled", "^(given:.:[a-z]+):.$", "$1"))
             .where("attempt > 0 or kind != settled"))
    by_text = stored(mentions.select("mark", "kind", "entity").distinct().join(moved, ["kind", "entity"])
                     .groupBy(F.col("mark").alias("_mark")).agg(F.collect_list(F.struct("kind", "entity", "settled", "attempt")).alias("_moved")),
                     "moved-surrogates")
    if by_text.count() <= BROADCAST_TEXTS:
        by_text = F.broadcast(by_text)
    joined = docs.join(by_text, F.xxhash64("text") == F.col("_mark"), "left").drop("_mark")
    return joined.mapInArrow(rewrite, docs.schema)
