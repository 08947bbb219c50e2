"""Declared schemas of the input tables.

Every column is nullable: the source system declares no constraints, so the
reports must cope with NULLs anywhere (only ``taskid``/``loadtime`` and the
roster logins are filled in practice).
"""

from pyspark.sql import types as T

ASSIGNMENTS_SCHEMA = T.StructType(
    [
        T.StructField("taskid", T.LongType()),
        T.StructField("reportdate", T.DateType()),
        T.StructField("siteid", T.StringType()),
        T.StructField("machineid", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("supervisor", T.StringType()),
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("stoptime", T.TimestampNTZType()),
        T.StructField("actualseconds", T.LongType()),
        T.StructField("loadtime", T.TimestampNTZType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("supervisor", T.StringType()),
        T.StructField("addressid", T.StringType()),
        T.StructField("usergroup", T.StringType()),
        T.StructField("workteam", T.StringType()),
    ]
)

ADDRESSES_SCHEMA = T.StructType(
    [
        T.StructField("addressname", T.StringType()),
        T.StructField("addressid", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ]
)

SUBGROUPS_SCHEMA = T.StructType(
    [
        T.StructField("usergroup", T.StringType()),
        T.StructField("subgroup", T.StringType()),
    ]
)

WORKTEAMS_SCHEMA = T.StructType(
    [
        T.StructField("workteam", T.StringType()),
        T.StructField("workteamname", T.StringType()),
    ]
)

ROSTER_SCHEMAS = {
    "users": USERS_SCHEMA,
    "addresses": ADDRESSES_SCHEMA,
    "subgroups": SUBGROUPS_SCHEMA,
    "workteams": WORKTEAMS_SCHEMA,
}

ALL_SCHEMAS = {"assignments": ASSIGNMENTS_SCHEMA, **ROSTER_SCHEMAS}
