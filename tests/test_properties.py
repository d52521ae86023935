"""Tests for property files with user-defined columns. The malformed records are synthetic."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import write_files
from trigauge.sources.logs import HeaderError
from trigauge.sources.properties import PropertyFile

PROPERTIES_CSV = """\
Kind,mean.degree,db_index,girth,unused
" Réseau, ""big""
and old ",2,1,3,
007,2.5e1,2,,
short,1
web,1,three,x,
"""


def test_infers_types_and_preserves_text(spark, tmp_path, caplog):
    file = PropertyFile(spark, write_files(tmp_path, {"own.csv": PROPERTIES_CSV}))
    assert list(file.types.values()) == ["text", "number", "integer", "integer"]
    assert file.table().columns == [
        "graph_id",
        "Kind",
        "mean.degree",
        "girth",
        "unused",
    ]
    assert collect_sorted_rows(file.table(graph_id=1)) == [
        (1, ' Réseau, "big"\nand old ', 2.0, 3, None)
    ]
    assert_rows_equal(
        collect_sorted_rows(file.values().filter("graph_id = 2").drop("graph_id")),
        [
            ("Kind", "text", None, None, "007"),
            ("mean.degree", "number", None, 25.0, None),
            ("girth", "integer", None, None, None),
            ("unused", "integer", None, None, None),
        ],
    )
    assert [text.strip() for (text,) in collect_sorted_rows(file.malformed())] == [
        "short,1",
        "web,1,three,x,",
    ]
    assert "2 malformed records" in caplog.text


def test_declared_types_override_inferred_types(spark, tmp_path):
    path = write_files(tmp_path, {"own.csv": PROPERTIES_CSV})
    file = PropertyFile(spark, path, {"girth": "text", "mean.degree": "integer"})
    assert [row[2:4] for row in collect_sorted_rows(file.table())] == [(2, "3")]
    assert file.malformed().count() == 3
    with pytest.raises(ValueError, match="types must map"):
        PropertyFile(spark, path, {"height": "integer"})


@pytest.mark.parametrize(
    "text", ["graph,size\n1,2\n", "db_index,size,Size\n1,2,3\n", ""]
)
def test_rejects_header_with_missing_id_or_duplicate_column(spark, tmp_path, text):
    with pytest.raises(HeaderError):
        PropertyFile(spark, write_files(tmp_path, {"own.csv": text}))
