"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never an inferred one. Money uses
exact decimals: decimal(12,2) for prices, decimal(5,4) for rates (0.19, not
19), decimal(24,6) for totals and decimal(26,8) for installment amounts.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 4)
AMOUNT = T.DecimalType(24, 6)
INSTALLMENT_AMOUNT = T.DecimalType(26, 8)
SUM_AMOUNT = T.DecimalType(34, 6)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BANKS = _struct(("bank_id", T.LongType()), ("name", T.StringType()))
DISEASES = _struct(("disease_id", T.LongType()), ("name", T.StringType()))
FAMILIES = _struct(("family_id", T.LongType()), ("name", T.StringType()), ("tax_rate", RATE))
CONTACT = _struct(
    ("contact_id", T.LongType()),
    ("national_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
)
LABS = _struct(
    ("lab_id", T.LongType()),
    ("name", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("fax", T.StringType()),
    ("contacts", T.ArrayType(CONTACT, True)),
)
PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("stock", T.IntegerType()),
    ("own_tax_rate", RATE),
    ("price", PRICE),
    ("total", AMOUNT),
)
PRODUCT_FAMILIES = _struct(
    ("family_id", T.LongType()),
    ("disease_id", T.LongType()),
    ("product_id", T.LongType()),
    ("status", T.StringType()),
)
PRODUCT_LABS = _struct(("product_id", T.LongType()), ("lab_id", T.LongType()))
CUSTOMERS = _struct(
    ("customer_id", T.LongType()),
    ("national_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("standing", T.StringType()),
)
BANK_ACCOUNTS = _struct(
    ("account_id", T.StringType()),
    ("customer_id", T.LongType()),
    ("bank_id", T.LongType()),
    ("account_number", T.StringType()),
    ("account_type", T.StringType()),
)
CUSTOMER_UPLOADS = _struct(
    ("file_name", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType())
)
ORDERS = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("total", AMOUNT),
    ("order_date", T.DateType()),
    ("status", T.StringType()),
)
ORDER_LINES = _struct(
    ("line_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("unit_price", PRICE),
    ("tax_rate", RATE),
    ("quantity", T.IntegerType()),
    ("total", AMOUNT),
)
CHANGE_FEED = _struct(
    ("seq", T.LongType()),
    ("table_name", T.StringType()),
    ("op", T.StringType()),
    ("order_before", ORDERS),
    ("order_after", ORDERS),
    ("line_before", ORDER_LINES),
    ("line_after", ORDER_LINES),
    ("actor", T.StringType()),
    ("changed_at", T.TimestampType()),
)
CREDITS = _struct(
    ("credit_id", T.LongType()),
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("total", AMOUNT),
    ("installment_count", T.IntegerType()),
)
INSTALLMENTS = _struct(
    ("installment_id", T.LongType()),
    ("credit_id", T.LongType()),
    ("installment_no", T.IntegerType()),
    ("amount", INSTALLMENT_AMOUNT),
    ("paid", T.BooleanType()),
    ("paid_on", T.DateType()),
    ("due_on", T.DateType()),
)
AUDIT_LOG = _struct(
    ("customer", T.StringType()),
    ("order_total", T.StringType()),
    ("order_date", T.StringType()),
    ("status", T.StringType()),
    ("product", T.StringType()),
    ("unit_price", T.StringType()),
    ("tax_rate", T.StringType()),
    ("quantity", T.StringType()),
    ("line_total", T.StringType()),
    ("action", T.StringType()),
    ("actor", T.StringType()),
    ("changed_on", T.DateType()),
    ("table_name", T.StringType()),
    ("row_id", T.LongType()),
)

# Stored tables by name, as they lie in a data folder.
TABLES = {
    "banks": BANKS,
    "diseases": DISEASES,
    "families": FAMILIES,
    "labs": LABS,
    "products": PRODUCTS,
    "product_families": PRODUCT_FAMILIES,
    "product_labs": PRODUCT_LABS,
    "customers": CUSTOMERS,
    "bank_accounts": BANK_ACCOUNTS,
    "customer_uploads": CUSTOMER_UPLOADS,
    "order_headers": ORDERS,
    "order_lines": ORDER_LINES,
    "change_feed": CHANGE_FEED,
}

# Business vocabulary of the pharmacy, kept in Spanish as stored.
STANDING_GOOD = "BUEN COMPORTAMIENTO"
STANDING_NORMAL = "NORMAL"
STANDING_ARREARS = "EN MORA"
STANDINGS = (STANDING_GOOD, STANDING_NORMAL, STANDING_ARREARS)
STATUS_UNPAID = "DEBE"
STATUS_PAID = "PAGADO"
ORDER_STATUSES = (STATUS_UNPAID, STATUS_PAID)
ACCOUNT_TYPES = ("ahorro", "corriente")
TABLE_ORDERS = "pedido"
TABLE_LINES = "detalle_pedido"
ACTION_INSERT = "inserto"
ACTION_UPDATE = "actualizo"
ACTION_DELETE = "elimino"
