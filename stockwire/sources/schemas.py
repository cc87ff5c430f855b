"""Schemas of the source tables.

IDs are unique only within a tenant (within a tenant and family for bills and bill lines), so every
join key includes `tenant`. Any ID column other than `id` may be null or reference a deleted row.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stockwire.functions.amounts import AMOUNT_TYPE

Columns = dict[str, str]

TENANT_TABLES: dict[str, Columns] = {
    "tenant_config": {
        "id": "bigint",
        "tenant": "string",
        "third_party": "int",
        "software_name": "string",
    },
    "stores": {
        "id": "bigint",
        "tenant": "string",
        "retail_code": "string",
        "retail_name": "string",
        "shop_code": "string",
        "has_dept": "boolean",
        "enrollments": "array<string>",
    },
    "supply_firms": {
        "id": "bigint",
        "tenant": "string",
        "supply_name": "string",
        "self_flag": "boolean",
    },
    "goods": {
        "id": "bigint",
        "tenant": "string",
        "goods_code": "string",
        "goods_name": "string",
        "goods_spec": "string",
        "goods_type": "string",
        "goods_unit": "string",
        "rx_flag": "string",
        "def_supply_id": "bigint",
        "is_hidden": "boolean",
    },
    "code_map": {
        "goods_id": "bigint",
        "tenant": "string",
        "yb_goods_code": "string",
        "yb_type_code": "string",
    },
    "lots": {
        "id": "bigint",
        "tenant": "string",
        "lot_no": "string",
        "prod_date": "date",
        "invalid_date": "date",
    },
    "bill_docs": {
        "id": "bigint",
        "tenant": "string",
        "family": "string",
        "busi_date": "timestamp_ntz",
        "document_code": "string",
        "create_dept_id": "bigint",
        "retail_id": "bigint",
        "dept_id": "bigint",
        "supply_id": "bigint",
        "pur_type": "int",
        "resa_type": "int",
        "yb_pay_flag": "boolean",
        "yb_id_card": "string",
        "medical_insurance_no": "string",
        "user_code": "string",
        "yb_user_name": "string",
        "yb_resa_sex": "int",
        "yb_person_type": "string",
        "yb_area": "string",
        "yb_trade_no": "string",
        "yb_invoice_no": "string",
        "yb_cycle_no": "string",
        "yb_pay_money": AMOUNT_TYPE,
        "yb_cash_money": AMOUNT_TYPE,
        "yb_tc_money": AMOUNT_TYPE,
        "yb_gwy_money": AMOUNT_TYPE,
        "yb_sb_money": "string",
        "yb_db_money": "string",
        "yb_own_pay": AMOUNT_TYPE,
        "yb_own_expense": AMOUNT_TYPE,
    },
    "bill_lines": {
        "id": "bigint",
        "tenant": "string",
        "family": "string",
        "doc_id": "bigint",
        "goods_id": "bigint",
        "lot_id": "bigint",
        "goods_qty": AMOUNT_TYPE,
        "unit_price": AMOUNT_TYPE,
        "amount_money": AMOUNT_TYPE,
        "real_money": AMOUNT_TYPE,
        "resa_price": AMOUNT_TYPE,
        "pack_qty": AMOUNT_TYPE,
        "pack_name": "string",
        "sk_unit_price": AMOUNT_TYPE,
        "sk_amount_money": AMOUNT_TYPE,
    },
    "movements": {
        "id": "bigint",
        "tenant": "string",
        "create_dept_id": "bigint",
        "goods_id": "bigint",
        "come_from": "string",
        "source_entity": "string",
        "source_id": "bigint",
        "status": "int",
        "inout_flag": "int",
        "retail_flag": "boolean",
        "yb_complete_flag": "boolean",
        "busi_date": "date",
        "created_at": "timestamp_ntz",
    },
    "movement_lines": {
        "id": "bigint",
        "tenant": "string",
        "doc_id": "bigint",
        "create_dept_id": "bigint",
        "goods_qty": AMOUNT_TYPE,
    },
    "stock_history": {
        "id": "bigint",
        "tenant": "string",
        "dept_id": "bigint",
        "goods_id": "bigint",
        "goods_qty": AMOUNT_TYPE,
        "busi_date": "date",
        "memo": "string",
        "yb_complete_flag": "boolean",
    },
}
REPORT_ROW_COLUMNS = {
    "tenant": "string",
    "busi_doc_id": "bigint",
    "busi_dtl_id": "bigint",
    "bill_type": "int",
    "busi_date": "timestamp_ntz",
    "document_code": "string",
    "supply_name": "string",
    "retail_code": "string",
    "retail_name": "string",
    "goods_code": "string",
    "erp_goods_code": "string",
    "goods_name": "string",
    "goods_spec": "string",
    "goods_type": "string",
    "goods_unit": "string",
    "goods_rx_flag": "string",
    "goods_qty": AMOUNT_TYPE,
    "unit_price": AMOUNT_TYPE,
    "money": AMOUNT_TYPE,
    "lot_no": "string",
    "prod_date": "date",
    "invalid_date": "date",
    "software_name": "string",
    "customerid": "int",
    "customerurl": "string",
}
# A CDC record holds the row's full after-image; for deletes, only the key is meaningful.
_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "deleted": "boolean",
}

SOURCE_TABLES: dict[str, Columns] = {
    "tenant_registry": {"line_no": "bigint", "line": "string"},
    **TENANT_TABLES,
    "movement_changes": _CHANGE_COLUMNS | TENANT_TABLES["movements"],
    "bill_doc_changes": _CHANGE_COLUMNS | TENANT_TABLES["bill_docs"],
    "bill_line_changes": _CHANGE_COLUMNS | TENANT_TABLES["bill_lines"],
    "received_rows": {
        "id": "bigint",
        "received_at": "timestamp_ntz",
        **REPORT_ROW_COLUMNS,
    },
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` for missing columns, which Spark would silently read as null."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the given columns, in order, cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
