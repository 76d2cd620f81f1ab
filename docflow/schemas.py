"""Item schemas, all derived from one ordered column list.

The CSV export binds 51 columns by position. The item document drops six of
them and nests twelve into ``dimension`` and ``options``; the payload schema
used by consumers keeps the six dropped columns so that documents which still
carry them parse. Deriving every shape from ``ITEM_COLUMNS`` keeps producer and
consumer in step.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = "string"
INT = "int"
DOUBLE = "double"

# The 51 item columns of the CSV export, in file order, with their types.
ITEM_COLUMNS: list[tuple[str, str]] = [
    ("_id", STRING),
    ("type", STRING),
    ("SKU", STRING),
    ("name", STRING),
    ("isPublished", INT),
    ("IsFeatured", INT),
    ("VisibilityInCatalog", STRING),
    ("ShortDescription", STRING),
    ("Description", STRING),
    ("DateSalePriceStarts", STRING),
    ("DateSalePriceEnds", STRING),
    ("TaxStatus", STRING),
    ("TaxClass", STRING),
    ("InStock", INT),
    ("Stock", STRING),
    ("IsBackordersAllowed", INT),
    ("IsSoldIndividually", INT),
    ("weightInLbs", DOUBLE),
    ("lengthInInch", DOUBLE),
    ("widthInInch", DOUBLE),
    ("heightInInch", DOUBLE),
    ("isCustomerReviewsAllowed", INT),
    ("PurchaseNote", STRING),
    ("SalePrice", DOUBLE),
    ("RegularPrice", DOUBLE),
    ("Categories", STRING),
    ("Tags", STRING),
    ("ShippingClass", STRING),
    ("Images", STRING),
    ("DownloadLimit", INT),
    ("DownloadExpiryDays", STRING),
    ("Parent", STRING),
    ("GroupedProducts", STRING),
    ("Upsells", STRING),
    ("CrossSells", STRING),
    ("ExternalURL", STRING),
    ("ButtonText", STRING),
    ("Position", INT),
    ("attribute1Name", STRING),
    ("attribute1Values", STRING),
    ("attribute1visible", INT),
    ("attribute1global", INT),
    ("attribute2Name", STRING),
    ("attribute2Values", STRING),
    ("attribute2visible", INT),
    ("attribute2global", INT),
    ("wpcomIsMarkdown", INT),
    ("download1Name", STRING),
    ("download1URL", STRING),
    ("download2Name", STRING),
    ("download2URL", STRING),
]

# Columns the producer removes before publishing.
DROPPED_COLUMNS = ["Stock", "Upsells", "CrossSells", "ExternalURL", "ButtonText", "Position"]

# Columns folded into the ``dimension`` struct, in order.
DIMENSION_COLUMNS = ["weightInLbs", "lengthInInch", "widthInInch", "heightInInch"]

# Columns folded into ``options.attribute1`` and ``options.attribute2``, in order.
ATTRIBUTE1_COLUMNS = ["attribute1Name", "attribute1Values", "attribute1visible", "attribute1global"]
ATTRIBUTE2_COLUMNS = ["attribute2Name", "attribute2Values", "attribute2visible", "attribute2global"]

NESTED_COLUMNS = DIMENSION_COLUMNS + ATTRIBUTE1_COLUMNS + ATTRIBUTE2_COLUMNS

COLUMN_NAMES = [name for name, _ in ITEM_COLUMNS]
COLUMN_TYPES = dict(ITEM_COLUMNS)
INT_COLUMNS = [n for n, t in ITEM_COLUMNS if t == INT]
DOUBLE_COLUMNS = [n for n, t in ITEM_COLUMNS if t == DOUBLE]
NUMERIC_COLUMNS = [n for n, t in ITEM_COLUMNS if t in (INT, DOUBLE)]

# Top-level scalar fields of the payload (document plus the dropped columns), in record order.
PAYLOAD_SCALARS = [n for n in COLUMN_NAMES if n not in NESTED_COLUMNS]
# Top-level scalar fields of the published document, in record order.
DOCUMENT_SCALARS = [n for n in PAYLOAD_SCALARS if n not in DROPPED_COLUMNS]

ID_COLUMN = "_id"

_SPARK_TYPES = {STRING: T.StringType(), INT: T.IntegerType(), DOUBLE: T.DoubleType()}


def _fields(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, _SPARK_TYPES[COLUMN_TYPES[n]], True) for n in names]


def csv_schema() -> T.StructType:
    """The 51 typed columns of an item export, bound by position."""
    return T.StructType(_fields(COLUMN_NAMES))


def csv_text_schema() -> T.StructType:
    """The 51 columns as text, for reading before typing (see ``functions.typing``)."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in COLUMN_NAMES])


def dimension_type() -> T.StructType:
    return T.StructType(_fields(DIMENSION_COLUMNS))


def attribute_type(columns: list[str]) -> T.StructType:
    return T.StructType(_fields(columns))


def options_type() -> T.StructType:
    return T.StructType(
        [
            T.StructField("attribute1", attribute_type(ATTRIBUTE1_COLUMNS), True),
            T.StructField("attribute2", attribute_type(ATTRIBUTE2_COLUMNS), True),
        ]
    )


def document_schema() -> T.StructType:
    """The 35-field item document: 33 scalars, ``dimension`` and ``options``."""
    return T.StructType(
        _fields(DOCUMENT_SCALARS)
        + [T.StructField("dimension", dimension_type(), True), T.StructField("options", options_type(), True)]
    )


def payload_schema() -> T.StructType:
    """The 41-field consumer payload: the document plus the six dropped columns in record order."""
    return T.StructType(
        _fields(PAYLOAD_SCALARS)
        + [T.StructField("dimension", dimension_type(), True), T.StructField("options", options_type(), True)]
    )
