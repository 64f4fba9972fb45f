"""Property-based tests of export parsing against a Python reference, using malformed input."""

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.functions.text import WHITE_SPACE
from martwright.schema import EXPORT_LINES
from martwright.sources.export import Export
from tests.support import create_df, collect_sorted_rows

junk_text = st.text(
    'ab1é;"\\,\0\x1f\N{GRINNING FACE}' + WHITE_SPACE.replace("\n", ""), max_size=5
)


def packed_field_strategy(valid_items):
    return st.lists(valid_items | junk_text, max_size=4).map(";".join)


records = st.tuples(
    *[junk_text.map("x".__add__) | junk_text] * 9,
    packed_field_strategy(st.integers(-(10**10), 10**10).map(str)),
    packed_field_strategy(
        st.from_regex(r"[0-2][0-9]{3}[01][0-2][0-3][019]", fullmatch=True)
    ),
    junk_text,
).map("\t".join)


def reference_parse_date(text):
    try:
        return date(
            *map(int, re.fullmatch("([0-9]{4})([0-9]{2})([0-9]{2})", text).groups())
        )
    except (AttributeError, ValueError):
        return None


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(records | junk_text, min_size=10, max_size=30))
def test_records_and_purchases_match_python_reference(spark, texts):
    lines = [("f.tsv", line_no, text) for line_no, text in enumerate(texts, start=1)]
    expected_records, expected_purchases = [], []
    for file_name, line_no, text in lines[1:]:
        fields = text.strip(WHITE_SPACE).split("\t")[:11]
        if len(fields) < 11:
            continue
        expected_records.append((file_name, line_no, *fields))
        name = " ".join(re.findall(f"[^{WHITE_SPACE}]+", fields[0]))
        items = zip(*(fields[index].split(";") for index in (5, 9, 10)))
        for position, (product, raw_quantity, raw_date) in enumerate(items, start=1):
            quantity = (
                int(raw_quantity)
                if re.fullmatch("-?[0-9]{1,9}", raw_quantity)
                else None
            )
            expected_purchases.append(
                (
                    line_no,
                    position,
                    name,
                    product,
                    quantity,
                    reference_parse_date(raw_date),
                )
            )

    export = Export.from_lines(create_df(spark, lines, EXPORT_LINES))
    assert collect_sorted_rows(export.raw_records()) == expected_records
    columns = [
        "line_no",
        "position",
        "name",
        "product_name",
        "quantity_ordered",
        "order_date",
    ]
    assert collect_sorted_rows(export.purchases().select(columns)) == expected_purchases
