"""Declared schemas of the shop's order and payment feeds and of the report.

Inputs are always read against these schemas, never inferred, so a file that
does not fit them fails loudly instead of silently changing a column's type.
Column names are the feeds' own (Portuguese) names: they are the data contract.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One order as received: id, product, unit price, quantity, creation instant,
# Brazilian state code and customer id.
ORDERS = StructType(
    [
        StructField("id_pedido", StringType(), True),
        StructField("produto", StringType(), True),
        StructField("valor_unitario", FloatType(), True),
        StructField("quantidade", LongType(), True),
        StructField("data_criacao", TimestampType(), True),
        StructField("uf", StringType(), True),
        StructField("id_cliente", LongType(), True),
    ]
)

# The fraud assessment nested in each payment: fraude true means fraud.
FRAUD_ASSESSMENT = StructType(
    [
        StructField("fraude", BooleanType(), True),
        StructField("score", FloatType(), True),
    ]
)

# One payment attempt: status true means approved, false means declined.
PAYMENTS = StructType(
    [
        StructField("id_pedido", StringType(), True),
        StructField("forma_pagamento", StringType(), True),
        StructField("valor_pagamento", FloatType(), True),
        StructField("status", BooleanType(), True),
        StructField("data_processamento", TimestampType(), True),
        StructField("avaliacao_fraude", FRAUD_ASSESSMENT, True),
    ]
)

# The report: one row per qualifying (order row, payment row) pair.
REPORT = StructType(
    [
        StructField("id_pedido", StringType(), True),
        StructField("uf", StringType(), True),
        StructField("forma_pagamento", StringType(), True),
        StructField("valor_total", DoubleType(), True),
        StructField("data_pedido", TimestampType(), True),
    ]
)

REPORT_COLUMNS = [field.name for field in REPORT.fields]

# The report's order: state, then payment method, then order creation time.
REPORT_SORT_COLUMNS = ["uf", "forma_pagamento", "data_pedido"]
