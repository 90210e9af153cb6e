"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from oddsmith.sources.filesystem import escape_glob, configure_listing_parallelism

# The twelve columns of a campaign record and their types.
CAMPAIGN_COLUMNS = {
    "backers_count": "bigint",
    "blurb": "string",
    "category": "string",
    "country": "string",
    "created_at": "bigint",
    "deadline": "bigint",
    "goal": "double",
    "launched_at": "bigint",
    "name": "string",
    "staff_pick": "boolean",
    "state": "string",
    "usd_pledged": "double",
}

_CAMPAIGN_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in CAMPAIGN_COLUMNS.items()
)
_CAMPAIGN_SCHEMA = f"row_id bigint, campaign_id bigint, {_CAMPAIGN_FIELDS_DDL}, exported_at timestamp_ntz"

SCHEMAS = {
    "campaigns": _CAMPAIGN_SCHEMA,
    "new_campaigns": f"{_CAMPAIGN_SCHEMA}, has_video boolean",
    "export_files": "file_id bigint, path string, arrived_at timestamp_ntz, content string",
    "predictions": (
        "prediction_id bigint, model_name string, fold int, row_id bigint, label int, prediction int, "
        "probability double, scored_at timestamp_ntz"
    ),
    "fold_scores": (
        "study_id bigint, feature string, run_no int, fold int, bic double, sensitivity double, "
        "specificity double, npv double, ppv double, balanced_accuracy double, f1 double, "
        "logged_at timestamp_ntz"
    ),
    "model_terms": "model_id bigint, term string, center double, spread double, weight double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read the table ``name``, which may be a single Parquet file or a folder of them.

    With the declared schema, missing columns are read as null. Otherwise the schema is inferred from the files.
    """
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    return reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table ``name`` as a stream that processes each file once."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return build_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(pattern)


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default Spark ignores files a week older than the newest."""
    configure_listing_parallelism(spark)
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
