"""Builders for minimal synthetic pharmacy data. Each test adds only the rows it needs."""

from collections import defaultdict
from datetime import date, datetime

from stockwire.vocabulary import OPENING_MARKER, Family, Kind

NOON = datetime(2023, 5, 2, 12)


class PharmacyBuilder(defaultdict):
    """Source tables for one registered tenant with one enrolled store and one insured product."""

    def __init__(
        self, tenant: str = "north", cluster: str = "db1", third_party: int = 0
    ):
        super().__init__(list)
        self.tenant = tenant
        self["tenant_registry"].append(
            {"line_no": 1, "line": f"7,{tenant},{cluster},login"}
        )
        self.add("tenant_config", third_party=third_party)
        self.store()
        self.goods()

    def add(self, table: str, **values) -> int:
        """Add a row with the table's next id, and return that id."""
        row = {"id": len(self[table]) + 1, "tenant": self.tenant, **values}
        self[table].append(row)
        return row["id"]

    def store(self, **values) -> int:
        defaults = {"shop_code": "S1", "has_dept": True, "enrollments": ["PROG_A"]}
        return self.add("stores", **defaults | values)

    def goods(self, code: str | None = "C1", **values) -> int:
        goods_id = self.add("goods", **{"is_hidden": False} | values)
        if code:
            self.code(code, goods_id=goods_id)
        return goods_id

    def code(
        self, code: str | None, programme: str = "PROG_A", goods_id: int = 1
    ) -> None:
        self.add(
            "code_map", goods_id=goods_id, yb_goods_code=code, yb_type_code=programme
        )

    def bill(self, family: str = Family.SALE, **values) -> int:
        defaults = {"busi_date": NOON, "create_dept_id": 1, "retail_id": 1}
        regular_subtypes = {"resa_type": 1, "pur_type": 1}
        return self.add(
            "bill_docs", family=family, **defaults | regular_subtypes | values
        )

    def claim(self, **values) -> int:
        return self.bill(
            **{"yb_pay_flag": True, "medical_insurance_no": "card"} | values
        )

    def line(self, family: str = Family.SALE, **values) -> int:
        """Add a bill line, creating a new bill unless `doc_id` is given."""
        if "doc_id" not in values:
            values["doc_id"] = self.bill(family)
        return self.add(
            "bill_lines", family=family, **{"goods_id": 1, "goods_qty": 1} | values
        )

    def movement(self, kind: str = Kind.SALE, quantity=None, **values) -> int:
        defaults = {
            "create_dept_id": 1,
            "goods_id": 1,
            "status": 1,
            "inout_flag": 1,
            "retail_flag": True,
            "busi_date": date(2023, 5, 2),
        }
        movement_id = self.add("movements", come_from=kind, **defaults | values)
        if quantity is not None:
            self.add("movement_lines", doc_id=movement_id, goods_qty=quantity)
        return movement_id

    def sale(self, **bill_values) -> int:
        """Add a bill with one line and that line's movement, and return the movement's id."""
        return self.movement(source_id=self.line(doc_id=self.bill(**bill_values)))

    def opening(self, quantity, **values) -> int:
        return self.movement(
            Kind.OPENING, quantity, source_entity=OPENING_MARKER, **values
        )


def merge_tenant_tables(*pharmacies: PharmacyBuilder) -> dict[str, list[dict]]:
    """Combine the source tables of several tenants."""
    tables = defaultdict(list)
    for line_no, pharmacy in enumerate(pharmacies, start=1):
        for name, rows in pharmacy.items():
            tables[name] += [row | {"line_no": line_no} for row in rows]
    return tables
