"""Declared schemas and rules of the warehouse tables.

Every table is read with an explicit ``StructType``: nothing is inferred.  All
fields are nullable because Parquet columns read back as nullable; the columns
that must not hold nulls are listed in ``TableSpec.required`` and enforced by
the data-quality jobs in :mod:`jobmart.operators.quality`.

Date keys are ``yyyymmdd`` integers that name a business day in
``calendar_days``; money is decimal so sums stay exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

L = LongType()
S = StringType()


def D(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


def _struct(*cols) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


@dataclass(frozen=True)
class TableSpec:
    """What the warehouse declares about one table."""

    name: str
    schema: StructType
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    decimal_limit: dict[str, tuple[int, int]] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


CALENDAR = "calendar_days"
LOCATIONS = "plant_locations"
CLASSES = "product_classes"
MACHINES = "machine_types"
AGENTS = "agents"
ACCOUNTS = "accounts"
QUOTES = "quotes"
JOBS = "work_orders"
RUNS = "production_runs"
SHIPMENTS = "shipments"
INVOICES = "invoice_lines"
CHANGES = "job_changes"
BUDGETS = "cost_budgets"
PAYMENTS = "payments"
QUOTE_HISTORY = "quote_history"

# Parent table of each checked reference column, by reference kind.
_DATE = CALENDAR
_CUST = ACCOUNTS

SPECS: dict[str, TableSpec] = {
    CALENDAR: TableSpec(
        CALENDAR,
        _struct(
            ("time_id", L), ("time_year", L), ("time_quarter", L),
            ("time_month", L), ("time_day", L), ("time_week", L),
        ),
    ),
    LOCATIONS: TableSpec(
        LOCATIONS,
        _struct(("location_id", L), ("location_name", S)),
        max_length={"location_name": 50},
    ),
    CLASSES: TableSpec(
        CLASSES,
        _struct(("sales_class_id", L), ("sales_class_desc", S), ("base_price", D(8, 4))),
        nullable=("sales_class_desc",),
        max_length={"sales_class_desc": 250},
    ),
    MACHINES: TableSpec(
        MACHINES,
        _struct(
            ("machine_type_id", L), ("manufacturer", S), ("machine_model", S),
            ("rate_per_hour", D(7, 2)), ("number_of_machines", L),
        ),
        max_length={"manufacturer": 50, "machine_model": 10},
    ),
    AGENTS: TableSpec(
        AGENTS,
        _struct(
            ("sales_agent_id", L), ("sales_agent_name", S),
            ("sales_agent_state", S), ("country", S),
        ),
        max_length={"sales_agent_name": 60, "sales_agent_state": 2, "country": 25},
    ),
    ACCOUNTS: TableSpec(
        ACCOUNTS,
        _struct(
            ("cust_key", L), ("cust_name", S), ("city", S), ("country", S),
            ("credit_limit", D(10, 2)), ("e_mail_address", S), ("cust_state", S),
            ("zip", S), ("terms_code", S),
        ),
        nullable=("credit_limit",),
        max_length={
            "cust_name": 50, "city": 25, "country": 25, "e_mail_address": 50,
            "cust_state": 2, "zip": 10, "terms_code": 10,
        },
    ),
    QUOTES: TableSpec(
        QUOTES,
        _struct(
            ("lead_id", L), ("quote_qty", L), ("quote_price", D(11, 2)),
            ("lead_success", S), ("job_id", L), ("created_date", L), ("cust_id", L),
            ("location_id", L), ("sales_agent_id", L), ("sales_class_id", L),
        ),
        nullable=("job_id",),
        max_length={"lead_success": 1},
        references={
            "created_date": _DATE, "cust_id": _CUST, "location_id": LOCATIONS,
            "sales_agent_id": AGENTS, "sales_class_id": CLASSES,
        },
    ),
    JOBS: TableSpec(
        JOBS,
        _struct(
            ("job_id", L), ("contract_date", L), ("sales_agent_id", L),
            ("sales_class_id", L), ("location_id", L), ("cust_id_ordered_by", L),
            ("date_promised", L), ("date_ship_by", L), ("number_of_subjobs", L),
            ("unit_price", D(6, 2)), ("quantity_ordered", L), ("quote_qty", L),
        ),
        nullable=("contract_date", "sales_class_id", "date_promised", "date_ship_by"),
        references={
            "contract_date": _DATE, "sales_agent_id": AGENTS, "sales_class_id": CLASSES,
            "location_id": LOCATIONS, "cust_id_ordered_by": _CUST,
            "date_promised": _DATE, "date_ship_by": _DATE,
        },
    ),
    RUNS: TableSpec(
        RUNS,
        _struct(
            ("sub_job_id", L), ("cost_labor", D(12, 2)), ("cost_material", D(12, 2)),
            ("cost_overhead", D(12, 2)), ("machine_hours", D(8, 2)),
            ("quantity_produced", L), ("sub_job_amount", D(14, 2)), ("job_id", L),
            ("machine_type_id", L), ("sales_class_id", L), ("date_prod_begin", L),
            ("date_prod_end", L), ("location_id", L), ("cust_id_ordered_by", L),
        ),
        decimal_limit={
            "cost_labor": (8, 2), "cost_material": (8, 2), "cost_overhead": (8, 2),
            "sub_job_amount": (11, 2),
        },
        references={
            "machine_type_id": MACHINES, "sales_class_id": CLASSES,
            "date_prod_begin": _DATE, "date_prod_end": _DATE,
            "location_id": LOCATIONS, "cust_id_ordered_by": _CUST,
        },
    ),
    SHIPMENTS: TableSpec(
        SHIPMENTS,
        _struct(
            ("job_shipment_id", L), ("actual_quantity", L), ("requested_quantity", L),
            ("boxes", L), ("quantity_per_box", L), ("quantity_per_partial_box", L),
            ("shipped_amount", D(12, 2)), ("sub_job_id", L), ("sales_class_id", L),
            ("location_id", L), ("cust_id_ship_to", L), ("actual_ship_date", L),
            ("requested_ship_date", L), ("invoice_id", L),
        ),
        nullable=("quantity_per_partial_box", "invoice_id"),
        decimal_limit={"shipped_amount": (8, 2)},
        references={
            "sales_class_id": CLASSES, "location_id": LOCATIONS,
            "cust_id_ship_to": _CUST, "actual_ship_date": _DATE,
            "requested_ship_date": _DATE,
        },
    ),
    INVOICES: TableSpec(
        INVOICES,
        _struct(
            ("invoice_id", L), ("invoice_quantity", L), ("invoice_amount", D(12, 2)),
            ("quantity_shipped", L), ("sales_class_id", L), ("invoice_sent_date", L),
            ("invoice_due_date", L), ("cust_key", L), ("sales_agent_id", L),
            ("location_id", L),
        ),
        decimal_limit={"invoice_amount": (10, 2)},
        references={
            "sales_class_id": CLASSES, "invoice_sent_date": _DATE,
            "invoice_due_date": _DATE, "cust_key": _CUST,
            "sales_agent_id": AGENTS, "location_id": LOCATIONS,
        },
    ),
    CHANGES: TableSpec(
        CHANGES,
        _struct(
            ("change_id", L), ("contract_date", S), ("sales_agent_id", L),
            ("sales_class_id", L), ("location_id", L), ("cust_id_ordered_by", L),
            ("date_promised", S), ("date_ship_by", S), ("number_of_subjobs", L),
            ("unit_price", D(5, 2)), ("quantity_ordered", L), ("quote_qty", L),
            ("lead_id", L), ("received_at", TimestampType()),
        ),
        nullable=(
            "contract_date", "sales_agent_id", "sales_class_id", "location_id",
            "cust_id_ordered_by", "date_promised", "date_ship_by", "number_of_subjobs",
            "unit_price", "quantity_ordered", "quote_qty", "lead_id", "received_at",
        ),
    ),
    BUDGETS: TableSpec(
        BUDGETS,
        _struct(
            ("budget_id", L), ("location_id", L), ("machine_type_id", L), ("sales_class_id", L),
            ("report_begin_date_id", L), ("budget_units", L), ("budget_labor_cost", D(12, 0)),
            ("budget_material_cost", D(18, 2)), ("budget_machine_cost", D(12, 0)),
            ("budget_overhead_cost", D(18, 2)),
        ),
    ),
}

SPECS |= {
    PAYMENTS: TableSpec(
        PAYMENTS,
        _struct(
            ("payment_id", L), ("cust_key", L), ("payer_name", S), ("payer_city", S), ("invoice_id", L),
            ("paid_date", L), ("paid_amount", D(12, 2)), ("returned_date", L),
        ),
        nullable=("cust_key", "invoice_id", "returned_date"),
    ),
    QUOTE_HISTORY: TableSpec(
        QUOTE_HISTORY,
        _struct(("entry_id", L), ("lead_id", L), ("entry_date", L), ("status", S)),
    ),
}

# Source tables in load order: dimensions first, then facts, then staging.
SOURCE_TABLES = [
    CALENDAR, LOCATIONS, CLASSES, MACHINES, AGENTS, ACCOUNTS,
    QUOTES, JOBS, RUNS, SHIPMENTS, INVOICES, CHANGES,
]

# Tables whose rows may arrive twice as identical copies, and the column
# that identifies a copy.
COPY_KEYS = {SHIPMENTS: "job_shipment_id", INVOICES: "invoice_id", CHANGES: "change_id",
             BUDGETS: "budget_id", PAYMENTS: "payment_id"}

# Tables the job load writes.
ERROR_LOG_SCHEMA = _struct(("log_id", L), ("change_id", L), ("job_id", L), ("note", S))

SALES_SUMMARY_SCHEMA = _struct(
    ("financial_summary_sales_id", L), ("actual_units", L), ("actual_amount", D(18, 2)),
    ("forcast_unit", L), ("forcast_amount", D(18, 2)), ("location_id", L),
    ("sales_class_id", L), ("report_begin_date_id", L), ("report_end_date_id", L),
)

COST_SUMMARY_SCHEMA = _struct(
    ("financial_summary_cost_id", L), ("actual_units", L),
    ("actual_labor_cost", D(12, 0)), ("actual_material_cost", D(18, 2)),
    ("actual_machine_cost", D(12, 0)), ("actual_overhead_cost", D(18, 2)),
    ("budget_units", L), ("budget_labor_cost", D(12, 0)),
    ("budget_material_cost", D(18, 2)), ("budget_machine_cost", D(12, 0)),
    ("budget_overhead_cost", D(18, 2)), ("location_id", L), ("machine_type_id", L),
    ("sales_class_id", L), ("report_begin_date_id", L), ("report_end_date_id", L),
)

# Tables that jobs fill: the log of rejected changes and the period summaries.
LOAD_ERRORS = "load_error"
SALES_SUMMARY = "financial_summary_sales"
COST_SUMMARY = "financial_summary_cost"
DERIVED_TABLES = [LOAD_ERRORS, SALES_SUMMARY, COST_SUMMARY]
SPECS |= {
    LOAD_ERRORS: TableSpec(LOAD_ERRORS, ERROR_LOG_SCHEMA, nullable=("job_id",)),
    SALES_SUMMARY: TableSpec(SALES_SUMMARY, SALES_SUMMARY_SCHEMA, nullable=("forcast_unit", "forcast_amount")),
    COST_SUMMARY: TableSpec(COST_SUMMARY, COST_SUMMARY_SCHEMA, nullable=tuple(
        c for c in COST_SUMMARY_SCHEMA.fieldNames() if c.startswith("budget_"))),
}
