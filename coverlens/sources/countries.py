"""Parse country codes, names and regions from saved JSON lists."""

from pyspark.sql import DataFrame, SparkSession

from coverlens.functions.sql import exprs, literal

_COUNTRY_ENTRY_SCHEMA = (
    "struct<alpha2Code:string,name:string,region:string,subregion:string>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_country_file(spark: SparkSession, path: str, list_no: int = 1) -> DataFrame:
    """Read a single-line or multiline JSON file as one row of the ``country_lists`` table."""
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.selectExpr(f"bigint({literal(list_no)}) AS list_no", "value AS body")


def parse_country_lists(country_lists: DataFrame) -> DataFrame:
    """Return one row per country code, using its last entry in the latest list containing it.

    A body that is not exactly one well-formed JSON array of objects is skipped entirely.
    """
    # Spark's JSON parser ignores trailing content and accepts a single object as an array. Append
    # a sentinel array, which parses as the second element only if the body is exactly one array.
    wrapped = """concat('[', body, ',[{"name":"', md5(body), '"}]]')"""
    parsed = country_lists.selectExpr(
        "list_no",
        "md5(body) AS seal",
        f"from_json({wrapped}, 'array<array<{_COUNTRY_ENTRY_SCHEMA}>>', {_STRICT_JSON_OPTIONS}) AS arrays",
    )
    is_valid = (
        "size(arrays) = 2 AND get(get(arrays, 1), 0).name = seal "
        "AND forall(get(arrays, 0), entry -> entry IS NOT NULL)"
    )
    entries = parsed.selectExpr(
        "list_no",
        f"posexplode(if({is_valid}, get(arrays, 0), NULL)) AS (entry_no, entry)",
    )
    return (
        entries.filter("entry.alpha2Code IS NOT NULL")
        .groupBy(*exprs("entry.alpha2Code AS country_code"))
        .agg(*exprs("max_by(entry, struct(list_no, entry_no)) AS entry"))
        .selectExpr(
            "country_code",
            "entry.name AS country_name",
            "entry.region",
            "entry.subregion",
        )
    )
