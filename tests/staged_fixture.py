"""Staged new-job rows for the load tests, made up for the tests, with one fault per row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from warehouse_fixture import hand_worked

from jobmart.sources.schema import SPECS

GOOD = dict(contract_date="2021-02-01", date_promised="2021-03-01", date_ship_by="2021-02-15",
            sales_agent_id=1101, sales_class_id=1, location_id=1, cust_id_ordered_by=1,
            number_of_subjobs=2, unit_price=D("1.50"), quantity_ordered=100, quote_qty=100)

# change_id -> (changes to a good row, expected broken rules)
CASES = {
    1: (dict(lead_id=501), []),
    2: (dict(lead_id=501), ["lead_taken"]),                       # a lower valid change has it
    3: (dict(lead_id=502, contract_date=" 2021-02-01\t"), []),    # padding is trimmed
    4: (dict(lead_id=503, contract_date="2021/02/01"), ["bad_contract_date"]),
    5: (dict(lead_id=504, contract_date="2021-02-30"), ["bad_contract_date"]),
    6: (dict(lead_id=505, contract_date="2021-02-06"), ["bad_contract_date"]),   # a Saturday
    7: (dict(lead_id=506, contract_date="2031-02-03"), ["bad_contract_date"]),   # off the calendar
    8: (dict(lead_id=507, contract_date=""), ["bad_contract_date"]),
    9: (dict(lead_id=508, date_promised=None), ["missing_date_promised"]),
    10: (dict(lead_id=509, date_ship_by="2021-03-05"), ["date_order"]),
    11: (dict(lead_id=510, sales_agent_id=9), ["unknown_agent"]),
    12: (dict(lead_id=511, sales_class_id=9, location_id=9), ["unknown_class", "unknown_location"]),
    13: (dict(lead_id=512, cust_id_ordered_by=999), ["unknown_customer"]),
    14: (dict(lead_id=999), ["unknown_lead"]),
    15: (dict(lead_id=513), ["lead_taken"]),                      # lead already has a job
    16: (dict(lead_id=514, unit_price=D("0.00"), quantity_ordered=-5), ["bad_value"]),
    17: (dict(lead_id=515, unit_price=None, contract_date="2021-13-01"),
         ["bad_contract_date", "missing_unit_price"]),
    18: (dict(lead_id=516, sales_agent_id=9), ["unknown_agent"]),  # invalid, so 19 wins lead 516
    19: (dict(lead_id=516), []),
    20: (dict(lead_id=None), ["missing_lead_id"]),
}


def staged_rows():
    rows = []
    for change_id, (changes, _) in CASES.items():
        row = dict(GOOD, change_id=change_id, received_at=dt.datetime(2021, 1, 1, 0, change_id))
        row.update(changes)
        rows.append(tuple(row.get(c) for c in SPECS["job_changes"].columns))
    return rows + [rows[0]]                                           # change 1 arrives twice


def staged_warehouse(spark):
    wh = hand_worked(spark)
    quotes = [(lead, 100, D("150.00"), "N" if lead != 513 else "Y", 4 if lead == 513 else None,
               20210104, 1, 1, 1101, 1) for lead in range(501, 517)]
    accounts = [(1, "Acme", "Town", "US", D("1000.00"), "a@b.com", "NY", "10001", "NET30")]
    agents = [(1101, "Ann", "NY", "US")]
    wh = wh.with_table("quotes", spark.createDataFrame(quotes, SPECS["quotes"].schema))
    wh = wh.with_table("accounts", spark.createDataFrame(accounts, SPECS["accounts"].schema))
    wh = wh.with_table("agents", spark.createDataFrame(agents, SPECS["agents"].schema))
    return wh.with_table("job_changes", spark.createDataFrame(staged_rows(), SPECS["job_changes"].schema))
