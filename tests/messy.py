"""Generate small random source tables dominated by edge cases. All values are synthetic test data.

IDs are drawn from small ranges so that they collide across tenants and families. Foreign keys are
skewed, with one value accounting for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from stockwire.plans.changes import CHANGE_LOGS
from stockwire.vocabulary import OPENING_MARKER, Family, Kind

NATIVE_TENANTS = ("north", 'it\'s "50%"=药/店', "007")
CHAIN, SINGLE, UNCODED = THIRD_PARTY = ("chain", "single", "uncoded")
TENANTS = (*NATIVE_TENANTS, *THIRD_PARTY, "unlisted")

_TEXTS = ["plain", "Plain", "", " ", None, 'a,"b"\n\\c ', "药品😀", "ｚ", "long " * 700]
_AMOUNTS = [
    None,
    0,
    1,
    1,
    2,
    2,
    3,
    5,
    20,
    "0.5",
    "-2",
    "-7.25",
    "0.0001",
    "987654321.1234",
]
_AMOUNT_TEXTS = [None] * 12 + [
    "",
    "3.0",
    "-12.50",
    "+0.0",
    "-0.00",
    "007",
    "1" * 30,
    "0.12345",
] * 2
_BAD_AMOUNT_TEXTS = ["n/a", "1,204.50", " 1", "1\n", "1.", ".5", "1e3", "１２", "-"]
_PROGRAMMES = [
    "PROG_A",
    "PROG_A",
    "PROG_A2",
    "PROGXA",
    "PROG\nA",
    "prog_a",
    "OTHER",
    None,
]
_EDGE_CASE_DATES = [
    date(23, 5, 11),
    date(999, 12, 31),
    date(1000, 1, 1),
    date(2099, 12, 31),
    date.max,
]
# Just before a month boundary and the hours skipped and repeated by US daylight saving time.
_TIMESTAMPS = [
    datetime(2023, 6, 30, 23, 50),
    datetime(2023, 3, 12, 1, 55),
    datetime(2023, 11, 5, 0, 55),
]
_KINDS = (
    [Kind.SALE] * 3
    + [Kind.TRANSFER] * 2
    + [Kind.OPENING, Kind.DEPOT_RETURN, Kind.OVERAGE]
)
_KINDS += [Kind.LOSS, Kind.PURCHASE, Kind.PURCHASE_RETURN, "resadoc", None]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    tables = {
        "tenant_registry": _generate_registry(),
        "tenant_config": _generate_tenant_config(),
    }
    for tenant in TENANTS:
        for name, rows in (
            _generate_master_data(rng, tenant)
            | _generate_bills(rng)
            | _generate_ledger(rng)
        ).items():
            tables.setdefault(name, []).extend(
                {"tenant": tenant, **row} for row in rows
            )
    for rows in tables.values():
        rng.shuffle(rows)
    change_logs = {
        log.log: _changes(rng, tables[log.table], log.key) for log in CHANGE_LOGS
    }
    return tables | change_logs | {"received_rows": _generate_received_rows(rng)}


class _RandomValueGenerator(random.Random):
    def usually(self, value, *alternatives):
        return value if self.random() < 0.85 else self.choice([None, *alternatives])

    def link(self, max_id: int) -> int | None:
        foreign_key = 1 if self.random() < 0.3 else self.randint(1, max_id)
        return self.usually(foreign_key, foreign_key, 0, 2**40)

    def moment(self) -> datetime | None:
        offset = timedelta(
            seconds=300 * self.randrange(9), microseconds=self.choice([0, 0, 1])
        )
        return self.usually(self.choice(_TIMESTAMPS) + offset, datetime(2023, 12, 20))

    def day(self) -> date | None:
        return self.usually(date(2023, 3, 12) + timedelta(self.randrange(0, 420, 7)))

    def amounts(self, *columns: str) -> dict:
        return {name: self.choice(_AMOUNTS) for name in columns}

    def texts(self, *columns: str) -> dict:
        return {name: self.choice(_TEXTS) for name in columns}


def _generate_registry() -> list[dict]:
    clusters = ("db1", "db2", "DB1", "db2", "", "db1")
    registered_tenants = enumerate(NATIVE_TENANTS + THIRD_PARTY)
    lines = [
        f"{i},{name},{clusters[i]},https://{i}.example"
        for i, name in registered_tenants
    ]
    lines += ["+07,idle,db2,u,extra", "8,north,db2,moved", "", "# note", "1,,db1,u"]
    lines += [
        "2147483648,unlisted,,u",
        " 1,unlisted,,u",
        "1,unlisted,db1,",
        "1\n,unlisted,db1,u",
    ]
    return [{"line_no": 10 * i + 3, "line": line} for i, line in enumerate(lines)]


def _generate_tenant_config() -> list[dict]:
    rows = [
        (2, NATIVE_TENANTS[0], 0, None),
        (5, NATIVE_TENANTS[0], 1, "later"),
        (1, NATIVE_TENANTS[1], 2, " "),
    ]
    rows += [(1, tenant, 1, "") for tenant in (*THIRD_PARTY, "unlisted")]
    return [
        dict(zip(("id", "tenant", "third_party", "software_name"), row)) for row in rows
    ]


def _generate_master_data(
    rng: _RandomValueGenerator, tenant: str
) -> dict[str, list[dict]]:
    shop_code_overrides = {SINGLE: [" ", "", None], UNCODED: ["", None]}
    shop_codes = shop_code_overrides.get(tenant, ["S", "S", " ", "T", ""])
    enrollments = [
        ["PROG_A"],
        [None, "PROG_A2", "OTHER"],
        ["PROGXA"] * 2,
        rng.choice([None, []]),
    ]
    stores = [
        {
            "id": i + 1,
            "shop_code": code,
            "has_dept": i != 1,
            "enrollments": enrollments[i % 4],
            **rng.texts("retail_code", "retail_name"),
        }
        for i, code in enumerate(shop_codes)
    ]
    suppliers = [
        {"id": i + 1, "self_flag": flag, **rng.texts("supply_name")}
        for i, flag in enumerate([False, True, None])
    ]
    goods = [
        {
            "id": goods_id,
            "is_hidden": goods_id == 7,
            "def_supply_id": rng.link(3),
            "rx_flag": rng.choice(["1", "0", None]),
            **rng.texts(
                "goods_code", "goods_name", "goods_spec", "goods_type", "goods_unit"
            ),
        }
        for goods_id in (1, 3, 4, 5, 6, 7, 8)
    ]
    mappings = [(1, "C1", "PROG_A"), (2, "C2", "PROG_A"), (7, "C7", "PROG_A")] + [
        (
            rng.choice([None, *range(9)]),
            rng.choice(["C1", *_TEXTS]),
            rng.choice(_PROGRAMMES),
        )
        for _ in range(12)
    ]
    lots = [
        {
            "id": lot_id,
            "prod_date": rng.usually(rng.day(), *_EDGE_CASE_DATES),
            "invalid_date": rng.usually(rng.day(), *_EDGE_CASE_DATES),
            **rng.texts("lot_no"),
        }
        for lot_id in range(1, 13)
    ]
    code_map = [
        dict(zip(("goods_id", "yb_goods_code", "yb_type_code"), row))
        for row in mappings
    ]
    return dict(
        stores=stores, supply_firms=suppliers, goods=goods, code_map=code_map, lots=lots
    )


def _generate_bills(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    """Generate bill headers and lines, populating even columns that do not apply to the family."""
    docs, lines = [], []
    for family in Family.ALL:
        count = {Family.SALE: 60, Family.PURCHASE: 20}.get(family, 8)
        docs += [
            {"id": i + 1, "family": family, **_generate_bill(rng)} for i in range(count)
        ]
        lines += [
            {
                "id": i + 1,
                "family": family,
                "doc_id": rng.link(count),
                "goods_id": rng.link(8),
                "lot_id": rng.link(12),
                **rng.amounts("goods_qty", "unit_price", "amount_money", "real_money"),
                **rng.amounts(
                    "resa_price", "pack_qty", "sk_unit_price", "sk_amount_money"
                ),
                **rng.texts("pack_name"),
            }
            for i in range(3 * count)
        ]
    return {"bill_docs": docs, "bill_lines": lines}


def _generate_bill(rng: _RandomValueGenerator) -> dict:
    malformed_amount = rng.choice(_BAD_AMOUNT_TEXTS)
    return {
        "busi_date": rng.moment(),
        "supply_id": rng.link(3),
        "pur_type": rng.usually(rng.choice([1, 1, 2]), 3),
        "resa_type": rng.usually(rng.choice([1, 1, 1, 2]), 3),
        "yb_pay_flag": rng.usually(True, False),
        "yb_resa_sex": rng.usually(1, 2),
        "yb_id_card": rng.usually(f"N{rng.randrange(300)}", *_TEXTS),
        "medical_insurance_no": rng.usually(f"N{rng.link(200)}", *_TEXTS),
        "yb_trade_no": rng.usually(f"T{rng.link(200)}", *_TEXTS),
        "yb_sb_money": rng.choice([*_AMOUNT_TEXTS, malformed_amount]),
        "yb_db_money": rng.choice([*_AMOUNT_TEXTS, malformed_amount, malformed_amount]),
        **{name: rng.link(5) for name in ("create_dept_id", "retail_id", "dept_id")},
        **rng.amounts("yb_pay_money", "yb_cash_money", "yb_tc_money", "yb_gwy_money"),
        **rng.amounts("yb_own_pay", "yb_own_expense"),
        **rng.texts(
            "document_code", "user_code", "yb_user_name", "yb_person_type", "yb_area"
        ),
        **rng.texts("yb_invoice_no", "yb_cycle_no"),
    }


def _generate_ledger(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    movements = [
        {
            "id": i + 1,
            "create_dept_id": rng.link(5),
            "goods_id": rng.link(8),
            "come_from": rng.choice(_KINDS),
            "source_entity": rng.choice(["", "", "", None, OPENING_MARKER]),
            "source_id": rng.link(rng.choice([24, 90])),
            "status": rng.usually(1, 1, 0),
            "inout_flag": rng.choice([1, 1, 1, -1, -1, 0, 2, None]),
            "retail_flag": rng.usually(True, False),
            "yb_complete_flag": rng.choice([None, None, False, False, True]),
            "busi_date": rng.day(),
            "created_at": rng.moment(),
        }
        for i in range(250)
    ]
    lines = [
        {"id": i + 1, "doc_id": rng.link(250), **rng.amounts("goods_qty")}
        for i in range(500)
    ]
    history = [
        {
            "id": rng.randint(1, 3),
            "dept_id": rng.link(3),
            "goods_id": rng.link(8),
            "busi_date": rng.choice([None, date(2023, 1, 1)]),
            "memo": rng.usually("期初", "期初 "),
            "yb_complete_flag": rng.usually(False, True),
            **rng.amounts("goods_qty"),
        }
        for _ in range(60)
    ]
    return {
        "movements": movements,
        "movement_lines": lines,
        "stock_history": history + history[:5],
    }


def _changes(
    rng: _RandomValueGenerator, base_rows: list[dict], key_columns: list[str]
) -> list[dict]:
    """Generate CDC events with frequent timestamp ties, no-ops, unknown keys and duplicates."""
    target_rows = rng.sample(base_rows, len(base_rows) // 8)
    changes = []
    for change_id in rng.sample(range(10**6), len(base_rows) // 3):
        row = target_rows[0] if rng.random() < 0.3 else rng.choice(target_rows)
        key = {name: row[name] for name in key_columns} | {
            "id": row["id"] + rng.choice([0, 0, 0, 200])
        }
        metadata = {
            "change_id": change_id,
            "changed_at": rng.moment() or _TIMESTAMPS[0],
        }
        values = rng.choice([row, rng.choice(base_rows)])
        changes.append(values | key | metadata | {"deleted": rng.random() < 0.2})
    return changes + changes[:20]


def _generate_received_rows(rng: _RandomValueGenerator) -> list[dict]:
    return [
        {
            "id": i + 1,
            "received_at": rng.choice(_TIMESTAMPS[:2]),
            "tenant": rng.choice(TENANTS),
            "busi_doc_id": rng.link(300),
            "bill_type": rng.usually(1, 3),
            **rng.amounts("goods_qty", "money"),
            **rng.texts("goods_code", "goods_name"),
        }
        for i in range(2500)
    ]
