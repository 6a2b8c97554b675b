"""Schemas and readers for the input feeds in a data directory."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelspark.sources.folders import Folder
from panelspark.sources.scans import read_parquet_sized

CASE_MEASURES = ("cases", "deaths")
VACCINATION_MEASURES = (
    "persons_vaccinated",
    "persons_fully_vaccinated",
    "vaccine_doses_administered",
)
VACCINE_PRODUCTS = ("a", "b", "c", "d")
POLICY_INDEXES = (
    "stringencyindex_average",
    "governmentresponseindex_average",
    "containmenthealthindex_average",
    "economicsupportindex",
)
POLICY_MEASURES = (
    "school_closing",
    "workplace_closing",
    "gathering_limits",
    "stay_at_home",
    "travel_controls",
    "testing_policy",
    "mask_rules",
    "income_support",
    "debt_relief",
)
INDICATOR_YEARS = (2019, 2020, 2021, 2022)
GDP_GROWTH = "NY.GDP.MKTP.KD.ZG"
TOTAL_POPULATION = "SP.POP.TOTL"

SPLIT_CSV_SETTING = "spark.panelspark.splitCsv"
FILES_PER_BATCH = 10_000
# By default, a file stream skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"
_SUFFIXES = ("parquet", "csv", "jsonl", "json")
_JSON_KEY_PATTERN = re.compile(r'"([\w-]+)"\s*:')


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def get_count_columns(measures: Iterable[str]) -> tuple[str, ...]:
    """Return the daily and cumulative column names for each measure."""
    return tuple(
        f"{prefix}_{measure}"
        for measure in measures
        for prefix in ("new", "cumulative")
    )


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema with all columns nullable."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("-", "_")


@dataclass(frozen=True)
class Feed:
    """A named input source and its required columns. Other columns are never read.

    CSV files are split across tasks unless the feed has `free_text`, which may contain multiline values. If the
    data has none, set `SPLIT_CSV_SETTING` to true in the session to enable splitting.
    """

    name: str
    columns: Mapping[str, DataType]
    free_text: bool = False

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        return build_schema(self.columns)

    def leading(self, num_columns: int) -> "Feed":
        """Return a copy of the feed with only its first `num_columns` columns."""
        return replace(self, columns=dict(list(self.columns.items())[:num_columns]))

    def is_in(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether `data_dir` contains a file or directory for this feed in a supported format."""
        folder = Folder(spark, data_dir)
        return any(folder.has(f"{self.name}.{suffix}") for suffix in _SUFFIXES)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read `<name>.parquet`, falling back to the raw `<name>.csv`, `<name>.jsonl` or `<name>.json`.

        Each may be a file or a directory. A `.jsonl` file has one record per line and is splittable; a `.json` file
        is a single array of records and is not. Missing columns raise an error instead of being filled with nulls.
        """
        folder = Folder(spark, data_dir)
        path = f"{folder.path}/{self.name}"
        if folder.has(f"{self.name}.parquet"):
            self._require(spark.read.parquet(f"{path}.parquet").columns)
            return read_parquet_sized(
                folder, self.schema, f"{self.name}.parquet"
            ).select(*self.columns)
        if folder.has(f"{self.name}.csv"):
            whole_files = (
                self.free_text and spark.conf.get(SPLIT_CSV_SETTING, "false") != "true"
            )
            reader = spark.read.options(
                header=True, escape='"', enforceSchema=False, multiLine=whole_files
            )
            return self._typed(reader.csv(f"{path}.csv", mode="FAILFAST"))
        for suffix in ("jsonl", "json"):
            if folder.has(f"{self.name}.{suffix}"):
                return self._typed(
                    self._json_as_text(
                        spark, f"{path}.{suffix}", whole_files=suffix == "json"
                    )
                )
        raise FileNotFoundError(
            f"{data_dir} has no {self.name} in any of the formats {', '.join(_SUFFIXES)}"
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read `<name>.parquet` as a file stream, picking up new files as they arrive."""
        folder = Folder(spark, data_dir)
        path = f"{folder.path}/{self.name}"
        self._require(spark.read.parquet(f"{path}.parquet").columns)
        reader = spark.readStream.schema(self.schema).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        # The streaming file source only accepts a single file as a glob, so add braces to make the path a glob.
        suffix = "{parquet}" if folder.has_file(f"{self.name}.parquet") else "parquet"
        return reader.parquet(f"{path}.{suffix}").select(*self.columns)

    def _json_as_text(
        self, spark: SparkSession, path: str, whole_files: bool
    ) -> DataFrame:
        """Read JSON values as strings, taking the schema from the first record.

        Key spelling must be consistent across records. If the first record is missing a required key, the schema is
        inferred from all records.
        """
        reader = spark.read.options(
            mode="FAILFAST", primitivesAsString=True, multiLine=whole_files
        )
        sample = spark.read.text(path, lineSep="}").take(1)
        raw_keys = {
            _normalize_column_name(key): key
            for (record,) in sample
            for key in _JSON_KEY_PATTERN.findall(record)
        }
        if raw_keys.keys() >= self.columns.keys():
            reader = reader.schema(
                build_schema({raw_keys[name]: StringType() for name in self.columns})
            )
        return reader.json(path)

    def _require(self, source_columns: Iterable[str]) -> None:
        available_columns = {name.lower() for name in source_columns}
        if missing_columns := [
            name for name in self.columns if name not in available_columns
        ]:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing_columns)}"
            )

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        """Normalize case and hyphens in column names and cast to the feed schema. Counts like `12.0` are accepted."""
        renamed_df = raw_df.toDF(*map(_normalize_column_name, raw_df.columns))
        self._require(renamed_df.columns)
        count_columns = [
            name for name, dtype in self.columns.items() if dtype == LongType()
        ]
        cleaned_df = renamed_df.withColumns(
            {name: F.regexp_replace(name, r"\.0\z", "") for name in count_columns}
        )
        return cleaned_df.select(
            *(F.col(name).cast(dtype) for name, dtype in self.columns.items())
        )


CASE_COUNTS = get_count_columns(CASE_MEASURES)
VACCINATION_COUNTS = get_count_columns(VACCINATION_MEASURES)
PRODUCT_COUNTS = get_count_columns(
    f"doses_product_{product}" for product in VACCINE_PRODUCTS
)

CASES = Feed(
    "cases_deaths",
    {
        "date_reported": DateType(),
        **dict.fromkeys(("country", "country_code", "who_region"), StringType()),
        **dict.fromkeys(CASE_COUNTS, LongType()),
    },
)
CASE_UPDATES = Feed(
    "case_updates",
    {
        "update_id": LongType(),
        "published_at": TimestampNTZType(),
        "withdrawn": BooleanType(),
        **CASES.columns,
    },
)
VACCINATIONS = Feed(
    "vaccinations",
    {
        "date": DateType(),
        "location_key": StringType(),
        **dict.fromkeys(VACCINATION_COUNTS + PRODUCT_COUNTS, LongType()),
        "reporting_country": StringType(),
    },
)
# The date, location key and six count columns, excluding the per-product columns.
VACCINATION_TOTALS = VACCINATIONS.leading(8)
POLICY = Feed(
    "government_measures",
    {
        **dict.fromkeys(
            ("countryname", "countrycode", "jurisdiction", "date"), StringType()
        ),
        **dict.fromkeys(POLICY_INDEXES, DoubleType()),
    },
    free_text=True,
)
# The policy feed, extended with the level of each individual measure.
POLICY_LEVELS = replace(
    POLICY, columns={**POLICY.columns, **dict.fromkeys(POLICY_MEASURES, IntegerType())}
)
LOCATIONS = Feed(
    "locations",
    {
        **dict.fromkeys(
            ("name", "alpha_2", "alpha_3", "country_code", "iso_3166_2"), StringType()
        ),
        **dict.fromkeys(("region", "sub_region", "intermediate_region"), StringType()),
        **dict.fromkeys(
            ("region_code", "sub_region_code", "intermediate_region_code"), StringType()
        ),
    },
)
POPULATION = Feed(
    "population_data",
    {
        "economy": StringType(),
        "country": StringType(),
        **{f"yr{year}": DoubleType() for year in INDICATOR_YEARS},
    },
)
INDICATORS = Feed(
    "indicator_values",
    {
        **dict.fromkeys(("indicator", "economy", "country"), StringType()),
        "year": IntegerType(),
        "value": DoubleType(),
    },
)
DOWNLOADS = Feed(
    "downloads",
    {
        "download_id": LongType(),
        "feed": StringType(),
        "fetched_at": TimestampNTZType(),
        "http_status": IntegerType(),
        "body": StringType(),
    },
)
