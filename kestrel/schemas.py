"""Explicit schemas of the workflow's tables.

Reading with a declared schema skips inference passes and pins types
(ids as bigint, label and counts as int), so every job sees the same
columns whatever file format delivered them.
"""

from pyspark.sql import types as T

PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
]

PASSENGER = T.StructType(PASSENGER_FIELDS)
PASSENGER_COLUMNS = [f.name for f in PASSENGER_FIELDS]

BATCH = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())]
    + PASSENGER_FIELDS
)
BATCH_COLUMNS = [f.name for f in BATCH.fields]

DERIVED_FIELDS = [
    T.StructField("Title", T.StringType()),
    T.StructField("FamilySize", T.IntegerType()),
    T.StructField("IsAlone", T.IntegerType()),
]
PREPARED = T.StructType(PASSENGER_FIELDS + DERIVED_FIELDS)
PREPARED_COLUMNS = [f.name for f in PREPARED.fields]

SCORE_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

MODEL_RUN = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("parent_run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("model_path", T.StringType()),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "metrics",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())]
                )
            ),
        ),
        T.StructField("artifacts", T.ArrayType(T.StringType())),
    ]
)

STAGE_ASSIGNMENT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
        T.StructField("assigned_by", T.StringType()),
    ]
)

IDX_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "passengers": PASSENGER,
    "passenger_batches": BATCH,
    "score_requests": SCORE_REQUEST,
    "model_runs": MODEL_RUN,
    "stage_assignments": STAGE_ASSIGNMENT,
    "idx_files": IDX_FILE,
}
