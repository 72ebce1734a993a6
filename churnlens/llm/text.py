"""Words of a text, and Arrow functions that see one whole text at a time.

Texts are handled as UTF-8 bytes: lower-casing then touches A-Z alone, and
every byte of a non-ASCII character counts as part of a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII characters, and blanks the rest.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """What stands between ASCII white space, with A-Z lower-cased; none for null."""
    return text.lower().split() if text else []


def per_text(make: Callable[[], Callable[[bytes | None], tuple]], fields: StructType,
             text: Column) -> Column:
    """A struct column computed from each whole text.

    ``make`` runs once in each task and returns the function of one text
    (UTF-8 bytes or None); that returns a tuple in the order of ``fields``.
    The result counts as non-deterministic only so that filters on it do not
    make Spark compute it twice.
    """
    kind = to_arrow_type(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for batch in batches:
            yield pa.array([one(x.as_py()) for x in batch], type=kind)

    return F.arrow_udf(run, fields).asNondeterministic()(text.cast("binary"))
