"""MARC title and author against Python's XML parser, record by record."""

import xml.etree.ElementTree as ET

import pytest

from noticekit.plans import catalogue
from noticekit.sources.snapshot import read_table


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _expected(marc):
    if marc is None:
        return None, None
    try:
        root = ET.fromstring(marc)
    except ET.ParseError:
        return None, None
    fields = [e for e in root.iter() if _local(e.tag) == "datafield"]
    title_field = next((f for f in fields if f.get("tag") == "245"), None)
    author_field = next((f for f in fields if f.get("tag") == "100"), None)
    title = None
    if title_field is not None:
        title = "".join("".join(s.itertext()) for s in title_field if _local(s.tag) == "subfield" and s.get("code") in ("a", "b"))
    author = None
    if author_field is not None:
        first = next((s for s in author_field if _local(s.tag) == "subfield" and s.get("code") == "a"), None)
        author = None if first is None else "".join(first.itertext())
    return title, author


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marc_fields_match_parser(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.id: (r.marc_title, r.marc_author) for r in catalogue.marc_title_author(spark, tables).collect()}
    records = read_table(spark, tables, "bib_record").select("id", "marc").collect()
    expected = {r.id: _expected(r.marc) for r in records}
    assert got == expected
    assert any(t is None for t, _ in expected.values()) and any(t for t, _ in expected.values())


def _sms_text(value):
    import json
    import re
    import unicodedata
    text = value
    if value is not None and value.lstrip().startswith('"'):
        try:
            decoded = json.loads(value)
            if isinstance(decoded, str):
                text = decoded
        except ValueError:
            pass
    if text is None:
        return None
    kept = re.sub(r"[\-()\s]", "", text)
    return "".join(ch for ch in kept if unicodedata.category(ch) != "Zs")
