"""Profile flat tables on Spark, normalize them into keyed tables, and validate and update the results."""

from keyloom.spec import Field, ForeignKey, TableSpec

__all__ = ["Field", "ForeignKey", "TableSpec"]
