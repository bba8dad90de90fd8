"""Title and main author from MARC21 XML records.

Records are read with Python's XML parser in Arrow batches: Spark's own XML reader drops
subfields of white space only and text beside comments, and accepts text after the record.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TITLE_TAG = "245"
TITLE_CODES = ("a", "b")
AUTHOR_TAG = "100"
AUTHOR_CODE = "a"


def _subfields(record: ElementTree.Element, tag: str, codes: tuple[str, ...]) -> list[str] | None:
    """Texts of the first ``tag`` field's subfields with one of ``codes``; None without such a field."""
    field = next((f for f in record.iterfind(".//{*}datafield") if f.get("tag") == tag), None)
    if field is None:
        return None
    return ["".join(s.itertext()) for s in field.iterfind("{*}subfield") if s.get("code") in codes]


def title_and_author(marc: str | None) -> tuple[str | None, str | None]:
    """Subfields a and b of the first 245 field joined as they are, and the first subfield a of
    the first 100 field. Absent fields are None; so are both if the record is null or not well-formed."""
    if marc is None:
        return None, None
    try:
        record = ElementTree.fromstring(marc)
    except ElementTree.ParseError:
        return None, None
    title = _subfields(record, TITLE_TAG, TITLE_CODES)
    author = _subfields(record, AUTHOR_TAG, (AUTHOR_CODE,))
    return None if title is None else "".join(title), author[0] if author else None


@F.pandas_udf(StructType().add("marc_title", StringType()).add("marc_author", StringType()))
def marc_title_author(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for marc in batches:
        yield pd.DataFrame([title_and_author(m) for m in marc], columns=["marc_title", "marc_author"], dtype=object)
