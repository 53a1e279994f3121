"""Read and write the CSV files exchanged with analysts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from coverlens.functions.dates import ISO_DAY
from coverlens.functions.sql import assign, quoted
from coverlens.functions.text import to_latin1
from coverlens.operators.reshape import get_columns_by_type
from coverlens.sources.storage import Folder

# Multiline CSV files are not splittable, so cap the file size to keep read tasks short.
ROWS_PER_FILE = 1_000_000

# A Unicode non-character, used as the reader's null token so a quoted "" is not read as null.
_NO_NULL_TOKEN = chr(0xFFFF)


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect with a header, quotes escaped by doubling and whitespace preserved.

    Empty fields are null. Other strings are null only if set as ``null_token``, since 'NA' is a
    valid country code. With ``keep_empty``, empty strings are quoted to distinguish them from null.
    Unencodable characters are written as '?'. Files are splittable unless ``line_breaks`` enables
    multiline fields.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    date_format: str = ISO_DAY
    null_token: str = ""
    keep_empty: bool = True
    line_breaks: bool = False

    def _options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "dateFormat": self.date_format,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def read_options(self) -> dict[str, str]:
        """Return the Spark CSV reader options for this dialect."""
        options = {
            **self._options(),
            "multiLine": self.line_breaks,
            "enforceSchema": False,
            "enableDateTimeParsingFallback": False,
            "nullValue": self.null_token or (_NO_NULL_TOKEN if self.keep_empty else ""),
        }
        return {name: str(value) for name, value in options.items()}

    def read(self, folder: Folder, schema: StructType | str) -> DataFrame:
        """Read a published export, or any file or folder of files in this dialect.

        Values that cannot be parsed as their declared type become null. A header that does not
        match the schema raises an error.
        """
        reader = folder.spark.read.schema(schema).options(**self.read_options())
        return reader.csv(folder.current().path)

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write ``df`` to a new folder."""
        df.write.options(
            **self._options(),
            lineSep="\n",
            nullValue=self.null_token,
            emptyValue='""' if self.keep_empty else self.null_token,
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(folder.path)

    def publish(self, df: DataFrame, folder: Folder) -> DataFrame:
        """Publish ``df``, replacing any previous export, and read the result back."""
        return self.read(folder.publish(partial(self.write, df)), df.schema)


LATIN1_CSV = CsvFormat(encoding="ISO-8859-1", keep_empty=False, line_breaks=True)
UTF8_CSV = CsvFormat(line_breaks=True)
SEMICOLON_CSV = CsvFormat(separator=";", line_breaks=True)


def simulate_latin1_round_trip(df: DataFrame) -> DataFrame:
    """Simulate a write/read round trip through :data:`LATIN1_CSV` without writing a file."""
    columns = get_columns_by_type(df, StringType)
    # A single transform over all string columns keeps generated code within JVM size limits.
    encoded = f"transform(array({', '.join(map(quoted, columns))}), _text -> {to_latin1('_text')})"
    column_exprs = {name: f"_texts[{index}]" for index, name in enumerate(columns)}
    return assign(df.selectExpr("*", f"{encoded} AS _texts"), column_exprs).drop(
        "_texts"
    )
