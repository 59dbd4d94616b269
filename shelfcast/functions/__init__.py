"""Column expressions: calendar arithmetic, measures, parsing and labels. All run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks from a file header."""
    return col("`" + name.replace("`", "``") + "`")
