"""starwright: rule-driven PySpark operators for building and maintaining a retail star schema.

The package turns operational sales, stock and shipping tables into conformed dimensions and
facts, cleanses and validates them, keeps incremental and type 2 history, catalogs the result
and produces business reports. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own relational operators, so Catalyst plans the work and it scales with the data.
"""

from starwright.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
