"""Declared schemas of the landed tables and of the tables the jobs store.

Every read goes through one of these; nothing is inferred.  Timestamps are
zone-less (``timestamp_ntz``) and read as UTC.
"""

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_TYPES = {"string": StringType(), "double": DoubleType(), "bigint": LongType(),
          "date": DateType(), "timestamp_ntz": TimestampNTZType()}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

READINGS = _schema(
    "ts timestamp_ntz, plant string, type string, tag string, value double, "
    "status string, batch_id bigint, landed_at timestamp_ntz")

WASTE = _schema(
    "ts timestamp_ntz, plant string, type string, tag string, value double, unit string, "
    "status string, batch_id bigint, landed_at timestamp_ntz")

TAG_MASTER = _schema(
    "type string, tag string, sub_type string, alert_limit double, unit string, "
    "description string")

MASTER_UPDATES = _schema(
    "batch_id bigint, landed_at timestamp_ntz, type string, tag string, sub_type string, "
    "alert_limit double, unit string, description string")

PLANTS = _schema(
    "plant string, plant_abbr string, plant_code bigint, region string")

STEP_OUTCOMES = _schema(
    "run_id bigint, job string, run_date date, batch_id bigint, processing_date timestamp_ntz, "
    "plant string, step string, sub_sections string, file string, error string, "
    "error_loc string")

def with_columns(schema: StructType, columns: str) -> StructType:
    """A new schema: ``schema`` followed by ``columns`` (``schema`` is unchanged)."""
    return StructType(list(schema.fields) + list(_schema(columns).fields))


# Waste configuration: per plant and waste stream, the unit its figures come
# in and the factor that converts them to tonnes.
WASTE_CONFIG = _schema("plant string, tag string, unit string, to_tonnes double")

LANDED = {
    "readings": READINGS,
    "waste": WASTE,
    "tag_master": TAG_MASTER,
    "master_updates": MASTER_UPDATES,
    "plants": PLANTS,
    "step_outcomes": STEP_OUTCOMES,
    "waste_config": WASTE_CONFIG,
}

# Stored tables written by the jobs.
STORED_READINGS = _schema(
    "ts timestamp_ntz, plant string, type string, tag string, value double, status string, "
    "u_id string, batch_id bigint")

STORED_WASTE = _schema(
    "ts timestamp_ntz, plant string, type string, tag string, value double, unit string, "
    "status string, u_id string, batch_id bigint")

EXPORT = _schema(
    "run_date date, source string, ts timestamp_ntz, plant string, type string, tag string, "
    "value double, unit string, status string, u_id string, batch_id bigint")

# Month ends whose waste figures were replaced, with the last batch that did.
REPLACED_MONTHS = _schema("month_end timestamp_ntz, last_replace bigint")

# Stored tables of the ingest cycle carry the group of batches that wrote
# each row; it names the partition a replay of that group rewrites.
INGEST_PROGRESS = _schema("batch_group bigint, last_batch bigint, applied_at timestamp_ntz")

TAG_HEALTH = _schema(
    "day date, plant string, tag string, status string, minutes bigint")

TAG_ALARM = _schema(
    "day date, plant string, tag string, alarm string, minutes bigint")

RUN_LOG = _schema(
    "day date, log_type string, pipeline string, plant string, method_name string, "
    "sub_sections string, file string, error string, error_loc string, status string, "
    "processing_date timestamp_ntz")
