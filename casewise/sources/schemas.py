"""Declared schemas of the clinic tables.

Tables are read with these schemas rather than inferred ones, so a file with
a drifted column type fails at the scan instead of deep inside a job, and the
scan reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CLINICS = _schema(
    ("clinic_id", LongType()), ("clinic_code", StringType()), ("clinic_name", StringType()),
    ("region", StringType()), ("opened_on", DateType()), ("is_active", BooleanType()),
)

DOCTORS = _schema(
    ("doctor_id", LongType()), ("full_name", StringType()), ("specialization", StringType()),
    ("license_no", StringType()), ("is_active", BooleanType()), ("created_at", TimestampType()),
)

SCREENING_DATA = _schema(
    ("id", LongType()), ("user_id", LongType()), ("clinic_id", LongType()), ("doctor_id", LongType()),
    ("preferred_schedule", TimestampNTZType()), ("schedule_time", TimestampNTZType()),
    ("status", StringType()), ("consultation_status", StringType()), ("consultation_mode", StringType()),
    ("temperature", StringType()), ("blood_pressure", StringType()), ("weight", StringType()),
    ("symptoms_selected", StringType()), ("health_concern", StringType()), ("created_at", TimestampType()),
)

DOCTOR_NOTES = _schema(
    ("id", LongType()), ("screening_id", LongType()), ("schedule_time", TimestampNTZType()),
    ("doctor_id", LongType()), ("findings", StringType()), ("diagnosis", StringType()),
    ("prescription", StringType()), ("recommendations", StringType()), ("created_at", TimestampType()),
)

DISEASE_COUNTS = _schema(
    ("id", LongType()), ("clinic_id", LongType()), ("year", IntegerType()), ("month", StringType()),
    ("month_num", IntegerType()), ("weather", StringType()), ("disease", StringType()), ("cases", LongType()),
)

STAGED_COUNTS = _schema(
    ("batch_file", StringType()), ("clinic_code", StringType()), ("year", StringType()),
    ("month", StringType()), ("month_num", StringType()), ("disease", StringType()), ("cases", StringType()),
)

DIAGNOSIS_CHANGES = _schema(
    ("seq", LongType()), ("op", StringType()), ("note_id", LongType()), ("screening_id", LongType()),
    ("old_diagnosis", StringType()), ("new_diagnosis", StringType()), ("changed_at", TimestampType()),
)

SCHEDULE_CHANGES = _schema(
    ("seq", LongType()), ("screening_id", LongType()), ("old_time", TimestampNTZType()),
    ("new_time", TimestampNTZType()), ("changed_at", TimestampType()),
)

FORECAST_PAYLOADS = _schema(
    ("payload_id", LongType()), ("clinic_id", LongType()), ("fetched_at", TimestampType()),
    ("http_status", IntegerType()), ("body", StringType()),
)

TABLES: dict[str, StructType] = {
    "clinics": CLINICS,
    "doctors": DOCTORS,
    "screening_data": SCREENING_DATA,
    "doctor_notes": DOCTOR_NOTES,
    "disease_counts": DISEASE_COUNTS,
    "staged_counts": STAGED_COUNTS,
    "diagnosis_changes": DIAGNOSIS_CHANGES,
    "schedule_changes": SCHEDULE_CHANGES,
    "forecast_payloads": FORECAST_PAYLOADS,
}
