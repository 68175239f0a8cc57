"""Column names and schemas shared by the plan and chat jobs."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten fields of a plan record, in feed order.
PLAN_FIELDS = [
    "IssuerId",
    "IssuerId2",
    "BusinessDate",
    "StateCode",
    "SourceName",
    "NetworkName",
    "NetworkURL",
    "custnum",
    "MarketCoverage",
    "DentalOnlyPlan",
]

# The header line that opens every plan file.
PLAN_HEADER = ",".join(PLAN_FIELDS)

# The typed plan table: integer issuer ids, a real date, every other field text.
PLAN_SCHEMA = StructType(
    [
        StructField("IssuerId", IntegerType()),
        StructField("IssuerId2", IntegerType()),
        StructField("BusinessDate", DateType()),
        StructField("StateCode", StringType()),
        StructField("SourceName", StringType()),
        StructField("NetworkName", StringType()),
        StructField("NetworkURL", StringType()),
        StructField("custnum", StringType()),
        StructField("MarketCoverage", StringType()),
        StructField("DentalOnlyPlan", StringType()),
    ]
)

# Plan fields as a CSV reader sees them before typing: all text.
PLAN_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in PLAN_FIELDS])

# Columns of prepared plan rows, in order.
PREPARED_COLUMNS = [
    "IssuerId",
    "IssuerId2",
    "BusinessDate",
    "stcd",
    "srcnm",
    "NetworkName",
    "NetworkURL",
    "custnum",
    "MarketCoverage",
    "issueridcomposite",
    "sysdt",
    "systs",
]

CURATED_COLUMNS = PREPARED_COLUMNS + ["NetworkNameTrimmed"]

_CURATED_TYPES = {
    "IssuerId": IntegerType(),
    "IssuerId2": IntegerType(),
    "BusinessDate": DateType(),
    "sysdt": DateType(),
    "systs": TimestampType(),
}
# Curated plan rows as exported: typed ids and dates, load stamps, everything else text.
CURATED_SCHEMA = StructType(
    [StructField(c, _CURATED_TYPES.get(c, StringType())) for c in CURATED_COLUMNS]
)

ENRICHED_COLUMNS = PREPARED_COLUMNS + [
    "cleannetworkname",
    "curdt",
    "curts",
    "yr",
    "mth",
    "protocol",
    "state",
    "age",
    "profession",
]

# The mixed customer and state file, read five columns wide.
ROSTER_WIDTH = 5
ROSTER_RAGGED_SCHEMA = ", ".join(f"_c{i} string" for i in range(ROSTER_WIDTH))
CUSTOMER_FIELDS = ["Id", "Firstname", "Lastname", "Age", "Profession"]
STATE_FIELDS = ["Code", "State"]

# Position of a record in its message topic.
CHAT_POSITION = ["topic", "kafka_partition", "kafka_offset"]

# Intents a customer turn can be labelled with.
CHAT_INTENTS = ["tv_outage", "billing", "slow_internet", "disconnection", "relocation"]
