"""Validated load of staged new jobs.

Staged rows (``job_changes``) arrive with every column nullable and the three
dates as text.  :func:`check_staged_jobs` attaches, in one pass of joins and
column expressions, the parsed date keys and the sorted list of broken rules:

* ``missing_<column>`` -- a null in a required staged column;
* ``bad_<date column>`` -- text that, trimmed, is not a real ``yyyy-MM-dd``
  date that is also a calendar row (weekends and days off the calendar fail);
* ``unknown_agent|class|location|customer|lead`` -- an id with no parent row;
* ``lead_taken`` -- the lead already has a job, or a row ahead of this one in
  claim order names it and breaks no other rule;
* ``date_order`` -- not contract < ship-by < promised (checked only when all
  three dates resolved);
* ``bad_value`` -- unit price, quantity or number of sub-jobs not positive.

A null or bad value fails only its own rule; rules that need it are skipped.

Fixed dimensions are broadcast; customers and leads grow with the business,
so they are joined by a size-checked broadcast or a shuffle.  Lead claims are
resolved with one aggregate per lead (partial aggregation absorbs a lead
named by very many rows) joined back on the lead id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.keys import assign_surrogate_keys, number_rows
from jobmart.sources.schema import (
    ACCOUNTS,
    AGENTS,
    CALENDAR,
    CHANGES,
    CLASSES,
    ERROR_LOG_SCHEMA,
    JOBS,
    LOCATIONS,
    QUOTES,
)
from jobmart.sources.tables import Warehouse

# Staged date columns and the short name of their resolved key and status.
DATE_COLUMNS = {"contract_date": "contract", "date_promised": "promised", "date_ship_by": "ship_by"}

# Staged columns that must not be null for a row to load.
REQUIRED_COLUMNS = [
    "contract_date", "date_promised", "date_ship_by", "sales_agent_id", "sales_class_id",
    "location_id", "cust_id_ordered_by", "number_of_subjobs", "unit_price",
    "quantity_ordered", "quote_qty", "lead_id",
]

# Staged id column, parent table, parent key, rule broken when no parent exists.
LOOKUPS = [
    ("sales_agent_id", AGENTS, "sales_agent_id", "unknown_agent"),
    ("sales_class_id", CLASSES, "sales_class_id", "unknown_class"),
    ("location_id", LOCATIONS, "location_id", "unknown_location"),
    ("cust_id_ordered_by", ACCOUNTS, "cust_key", "unknown_customer"),
]

POSITIVE_COLUMNS = ["unit_price", "quantity_ordered", "number_of_subjobs"]

# Columns of a loaded job, in output order.
LOADED_COLUMNS = [
    "change_id", "job_id", "contract_date", "sales_agent_id", "sales_class_id", "location_id",
    "cust_id_ordered_by", "date_promised", "date_ship_by", "number_of_subjobs", "unit_price",
    "quantity_ordered", "quote_qty", "lead_id",
]


def trimmed(col: str):
    """Text with outer white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def parse_date_key(col: str):
    """``yyyymmdd`` key of a ``yyyy-MM-dd`` text date, null unless the text is exactly a real date."""
    text = trimmed(col)
    parsed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.date_format(parsed, "yyyyMMdd").cast("bigint")


def resolve_dates(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach ``<short>_key`` (a calendar row's key or null) and ``<short>_status`` per date column.

    Status is ``ok``, ``missing`` (null text) or ``bad`` (anything else).
    """
    for col, short in DATE_COLUMNS.items():
        key, status = f"{short}_key", f"{short}_status"
        staged = staged.withColumn(f"_{short}_try", parse_date_key(col))
        days = calendar.select(F.col("time_id").alias(key))
        staged = (staged.join(days, staged[f"_{short}_try"] == days[key], "left")
                  .drop(f"_{short}_try")
                  .withColumn(status, F.when(F.col(col).isNull(), F.lit("missing"))
                              .when(F.col(key).isNotNull(), F.lit("ok"))
                              .otherwise(F.lit("bad"))))
    return staged


def _attach_parents(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Flag ids that find their parent row, and attach the lead's current job id."""
    for col, table, key, _ in LOOKUPS:
        parent = wh.dim(table).select(F.col(key).alias(f"_{col}_parent"))
        staged = staged.join(parent, staged[col] == parent[f"_{col}_parent"], "left")
    leads = wh.table(QUOTES).select(F.col("lead_id").alias("_lead_parent"),
                                    F.col("job_id").alias("_lead_job"))
    return staged.join(leads, staged["lead_id"] == leads["_lead_parent"], "left")


def _rules_except_claims(dates_ok):
    rules = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED_COLUMNS]
    rules += [F.when(F.col(f"{s}_status") == "bad", F.lit(f"bad_{c}")) for c, s in DATE_COLUMNS.items()]
    rules += [F.when(F.col(c).isNotNull() & F.col(f"_{c}_parent").isNull(), F.lit(rule))
              for c, _, _, rule in LOOKUPS]
    rules.append(F.when(F.col("lead_id").isNotNull() & F.col("_lead_parent").isNull(),
                        F.lit("unknown_lead")))
    order_ok = ((F.col("contract_key") < F.col("ship_by_key"))
                & (F.col("ship_by_key") < F.col("promised_key")))
    rules.append(F.when(dates_ok & ~order_ok, F.lit("date_order")))
    not_positive = None
    for c in POSITIVE_COLUMNS:
        cond = F.col(c).isNotNull() & (F.col(c) <= 0)
        not_positive = cond if not_positive is None else (not_positive | cond)
    rules.append(F.when(not_positive, F.lit("bad_value")))
    return rules


def check_staged_jobs(wh: Warehouse, claim_order=("change_id",)) -> DataFrame:
    """Every distinct staged row with its parsed date keys, claim decision and sorted broken rules.

    ``claim_order`` ranks rows competing for one lead: the first otherwise
    valid row wins it.  Batch loads rank by ``change_id``; the streaming load
    ranks by arrival.
    """
    staged = resolve_dates(wh.rows(CHANGES), wh.dim(CALENDAR))
    staged = _attach_parents(staged, wh)
    dates_ok = ((F.col("contract_status") == "ok") & (F.col("promised_status") == "ok")
                & (F.col("ship_by_status") == "ok"))
    staged = staged.withColumn("_other", F.array_compact(F.array(*_rules_except_claims(dates_ok))))
    if not staged.isStreaming and staged.sparkSession.sparkContext.getCheckpointDir():
        # The checked rows feed both the per-lead claim totals and the final
        # decision; a reliable checkpoint computes the lookups once and cuts
        # their lineage.
        staged = staged.checkpoint()
    rank = F.struct(*[F.col(c) for c in claim_order])
    claims = (staged.where(F.col("_lead_parent").isNotNull())
              .groupBy(F.col("lead_id").alias("_claim_lead"))
              .agg(F.min(F.when(F.size("_other") == 0, rank)).alias("_winner")))
    staged = staged.join(claims, staged["lead_id"] == claims["_claim_lead"], "left")
    known_lead = F.col("_lead_parent").isNotNull()
    taken = known_lead & (F.col("_lead_job").isNotNull()
                          | (F.col("_winner").isNotNull() & (F.col("_winner") < rank)))
    errors = F.array_sort(F.array_distinct(F.array_compact(
        F.concat(F.col("_other"), F.array(F.when(taken, F.lit("lead_taken")))))))
    return (staged.withColumn("lead_known", known_lead)
            .withColumn("lead_has_job", F.col("_lead_job").isNotNull())
            .withColumn("taken", F.when(known_lead, taken))
            .withColumn("winner_change_id", F.col("_winner.change_id"))
            .withColumn("errors", errors)
            .withColumn("passes", F.size("errors") == 0)
            .drop(*[c for c in staged.columns if c.startswith("_")], "_winner", "_claim_lead"))


def validate_staged_jobs(wh: Warehouse) -> DataFrame:
    """One row per distinct staged change: its sorted broken rules and whether it passes."""
    return check_staged_jobs(wh).select("change_id", "errors", "passes")


def stage_resolve_dates(wh: Warehouse) -> DataFrame:
    """Each staged change's three text dates as calendar keys, with status ok, missing or bad."""
    staged = resolve_dates(wh.rows(CHANGES), wh.dim(CALENDAR))
    return staged.select("change_id", "contract_key", "contract_status", "promised_key",
                         "promised_status", "ship_by_key", "ship_by_status")


def stage_lead_claims(wh: Warehouse) -> DataFrame:
    """Per staged change naming an existing lead: whether the lead is taken, and who wins it.

    The winner is the lowest otherwise-valid change id naming a lead that has
    no job yet; a lead that already has a job has no winner.
    """
    checked = check_staged_jobs(wh).where(F.col("lead_known"))
    winner = F.when(~F.col("lead_has_job"), F.col("winner_change_id"))
    return checked.select("change_id", "lead_id", "taken", winner.alias("winner_change_id"))


def loaded_jobs(checked: DataFrame, jobs: DataFrame) -> DataFrame:
    """Passing rows as new jobs, numbered above the largest existing job id in change id order."""
    passing = checked.where(F.col("passes")).select(
        "change_id",
        F.col("contract_key").alias("contract_date"), "sales_agent_id", "sales_class_id",
        "location_id", "cust_id_ordered_by",
        F.col("promised_key").alias("date_promised"), F.col("ship_by_key").alias("date_ship_by"),
        "number_of_subjobs", F.col("unit_price").cast("decimal(6,2)").alias("unit_price"),
        "quantity_ordered", "quote_qty", "lead_id")
    return assign_surrogate_keys(passing, jobs, "job_id", ["change_id"]).select(*LOADED_COLUMNS)


def error_log(checked: DataFrame) -> DataFrame:
    """One log row per failing change and broken rule, numbered in change id then rule order."""
    failures = (checked.where(~F.col("passes"))
                .select("change_id", F.explode("errors").alias("note")))
    numbered = number_rows(failures, ["change_id", "note"], "log_id")
    return numbered.select("log_id", "change_id", F.lit(None).cast("bigint").alias("job_id"),
                           "note").to(ERROR_LOG_SCHEMA)


def convert_leads(quotes: DataFrame, loaded: DataFrame) -> DataFrame:
    """Quotes with each newly loaded job's lead given that job id and success flag ``Y``.

    Every other row and column is unchanged.  A lead is won by at most one
    loaded row, so the join keeps the quote count.
    """
    won = loaded.where(F.col("lead_id").isNotNull()).select(
        F.col("lead_id").alias("_won_lead"), F.col("job_id").alias("_new_job"))
    joined = quotes.join(won, quotes["lead_id"] == won["_won_lead"], "left")
    converted = F.col("_new_job").isNotNull()
    return joined.select(*[
        F.when(converted, F.col("_new_job")).otherwise(F.col("job_id")).alias("job_id") if c == "job_id"
        else F.when(converted, F.lit("Y")).otherwise(F.col("lead_success")).alias("lead_success")
        if c == "lead_success" else F.col(c)
        for c in quotes.columns])


BASE_MEASURES = ["read", "distinct", "loaded", "rejected"]


def quality_summary(raw: DataFrame, checked: DataFrame) -> DataFrame:
    """Rows read, distinct, loaded and rejected, and distinct changes failing each rule.

    All measures come from one aggregate over a union of labelled rows; the
    four base measures are always present, rules only when broken.
    """
    spark = raw.sparkSession
    zero = spark.createDataFrame([(m, 0) for m in BASE_MEASURES], "measure string, w int")
    read = raw.select(F.lit("read").alias("measure"), F.lit(1).alias("w"))
    distinct = checked.select(F.lit("distinct").alias("measure"), F.lit(1).alias("w"))
    outcome = checked.select(F.when(F.col("passes"), F.lit("loaded")).otherwise(F.lit("rejected"))
                             .alias("measure"), F.lit(1).alias("w"))
    rules = (checked.select(F.explode("errors").alias("_rule"))
             .select(F.concat(F.lit("rule:"), F.col("_rule")).alias("measure"), F.lit(1).alias("w")))
    return (zero.unionByName(read).unionByName(distinct).unionByName(outcome).unionByName(rules)
            .groupBy("measure").agg(F.sum("w").cast("bigint").alias("row_count")))


def load_error_log(wh: Warehouse) -> DataFrame:
    return error_log(check_staged_jobs(wh))


def load_quality_summary(wh: Warehouse) -> DataFrame:
    return quality_summary(wh.table(CHANGES), check_staged_jobs(wh))


def new_job_keys(wh: Warehouse) -> DataFrame:
    """Passing staged changes with the job ids they would get: ``change_id, job_id``."""
    return loaded_jobs(check_staged_jobs(wh), wh.table(JOBS)).select("change_id", "job_id")
