"""Table layouts, domain values and rule parameters of the retail store.

Everything that must stay byte for byte identical across the library lives
here: the two client kinds, the two payment methods, the phone pattern, the
declared text limits and the Ukrainian column labels of the report views.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Client kinds, byte for byte: legal entity, natural person.
LEGAL_ENTITY = "Юридична"
NATURAL_PERSON = "Фізична"
CLIENT_KINDS = (LEGAL_ENTITY, NATURAL_PERSON)

# Payment methods, byte for byte: cash, non-cash.
CASH = "готівковий"
NON_CASH = "безготівковий"
PAYMENT_METHODS = (CASH, NON_CASH)

# A phone is an optional plus sign, then 10 to 15 ASCII digits, nothing else.
# \A and \z anchor the whole string (Java's $ would accept a trailing newline).
PHONE_PATTERN = r"\A\+?[0-9]{10,15}\z"

# Discount is a percentage; a present value must lie in this closed range.
DISCOUNT_MIN = 3
DISCOUNT_MAX = 20

CLIENTS = "store_clients"
PRODUCTS = "store_products"
SALES = "store_sales"
SALE_INSERTS = "sale_inserts"
CLIENT_INSERTS = "client_inserts"
PRODUCT_INSERTS = "product_inserts"
REMOVAL_REQUESTS = "removal_requests"
SALE_LINE_VERSIONS = "sale_line_versions"

STORED_TABLES = (CLIENTS, PRODUCTS, SALES)

# Surrogate key of each stored table.
PRIMARY_KEYS = {CLIENTS: "client_id", PRODUCTS: "product_id", SALES: "sale_id"}

CLIENTS_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("legal_or_physical", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("contact_person", T.StringType()),
        T.StructField("account_number", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("stock_quantity", T.IntegerType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DecimalType(5, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivery_needed", T.BooleanType()),
        T.StructField("delivery_cost", T.DecimalType(10, 2)),
    ]
)

_BATCH_FIELDS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
]

SALE_INSERTS_SCHEMA = T.StructType(
    _BATCH_FIELDS
    + [
        T.StructField("sale_date", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivery_needed", T.BooleanType()),
        T.StructField("delivery_cost", T.DoubleType()),
    ]
)

CLIENT_INSERTS_SCHEMA = T.StructType(_BATCH_FIELDS + CLIENTS_SCHEMA.fields[1:])

PRODUCT_INSERTS_SCHEMA = T.StructType(
    _BATCH_FIELDS
    + [
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock_quantity", T.LongType()),
    ]
)

SALE_LINE_VERSIONS_SCHEMA = T.StructType(
    _BATCH_FIELDS
    + [
        T.StructField("source_line_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("cancelled", T.BooleanType()),
    ]
    + SALES_SCHEMA.fields[1:]
)

REMOVAL_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
    ]
)

SCHEMAS = {
    CLIENTS: CLIENTS_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    SALES: SALES_SCHEMA,
    SALE_INSERTS: SALE_INSERTS_SCHEMA,
    CLIENT_INSERTS: CLIENT_INSERTS_SCHEMA,
    PRODUCT_INSERTS: PRODUCT_INSERTS_SCHEMA,
    REMOVAL_REQUESTS: REMOVAL_REQUESTS_SCHEMA,
    SALE_LINE_VERSIONS: SALE_LINE_VERSIONS_SCHEMA,
}

# Declared VARCHAR limits, in Unicode code points, per stored table and column.
TEXT_LIMITS = {
    CLIENTS: {
        "company_name": 100,
        "legal_or_physical": 50,
        "address": 255,
        "phone": 15,
        "contact_person": 100,
        "account_number": 20,
    },
    PRODUCTS: {"product_name": 100},
    SALES: {"payment_method": 20},
}

# Columns that must hold a value (besides the surrogate key).
REQUIRED_COLUMNS = {
    CLIENTS: ("company_name", "legal_or_physical"),
    PRODUCTS: ("product_name", "price", "stock_quantity"),
    SALES: ("sale_date", "quantity", "payment_method", "delivery_needed"),
}

# Column labels of the report views, byte for byte.
SALE_REPORT_LABELS = {
    "sale_id": "Ідентифікатор продажу",
    "sale_date": "Дата продажу",
    "company_name": "Назва клієнта",
    "product_name": "Назва продукту",
    "quantity": "Кількість",
    "discount": "Знижка",
    "payment_method": "Спосіб оплати",
    "delivery_needed": "Потрібна доставка",
    "delivery_cost": "Вартість доставки",
    "total_amount": "Загальна сума",
}
PURCHASE_COUNT_LABELS = {
    "client_id": "Ідентифікатор клієнта",
    "company_name": "Назва компанії",
    "purchase_count": "Загальна кількість покупок",
}

# Money types: exact sums of gross (price x quantity) and net (after discount) amounts.
GROSS_SUM_TYPE = T.DecimalType(38, 2)
NET_SUM_TYPE = T.DecimalType(38, 6)
