"""The receiver's schemas for opening stock, movements, and sales with settlement details."""

from stockwire.functions.amounts import AMOUNT_TYPE, PRODUCT_TYPE, TOTAL_TYPE
from stockwire.sources.schemas import REPORT_ROW_COLUMNS

OPENING_COLUMNS = {
    "tenant": "string",
    "movement_id": "bigint",
    "goods_code": "string",
    "retail_code": "string",
    "retail_name": "string",
    "erp_goods_code": "string",
    "goods_name": "string",
    "goods_spec": "string",
    "goods_type": "string",
    "goods_unit": "string",
    "goods_rx_flag": "string",
    "goods_qty": TOTAL_TYPE,
    "software_name": "string",
    "upload_date": "timestamp_ntz",
    "create_date": "timestamp_ntz",
}
MOVEMENT_COLUMNS = REPORT_ROW_COLUMNS
SALE_COLUMNS = {
    **MOVEMENT_COLUMNS,
    "yb_cash_money": AMOUNT_TYPE,
    "yb_id_card": "string",
    "yb_pay_flag": "int",
    "yb_pay_money": AMOUNT_TYPE,
    "yb_user_code": "string",
    "yb_user_name": "string",
    "yb_resa_sex": "int",
    "yb_invoice_no": "string",
    "yb_trade_no": "string",
    "yb_cycle_no": "string",
    "medical_card_number": "string",
    "yb_own_pay": AMOUNT_TYPE,
    "yb_own_expense": AMOUNT_TYPE,
    "yb_tc_money": AMOUNT_TYPE,
    "yb_gwy_money": AMOUNT_TYPE,
    "yb_sb_money": "string",
    "yb_db_money": "string",
    "yb_person_type": "string",
    "yb_area": "string",
    "individual_account_pay": AMOUNT_TYPE,
    "resa_price": AMOUNT_TYPE,
    "pack_qty": AMOUNT_TYPE,
    "pack_name": "string",
    "receive_money": PRODUCT_TYPE,
}
