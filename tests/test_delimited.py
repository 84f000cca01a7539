"""Delimited extracts: every field is read back as the text in the file."""

import os
from ledgerloom.sources.delimited import read_delimited
from ledgerloom.sources.raw import RAW_SCHEMAS, RawTables


def test_ledger_extract_reads_back_as_text(spark, scratch):
    raw = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))["trans"]
    source = raw.collect()
    path = os.path.join(scratch, "trans.asc")
    with open(path, "w", newline="") as f:
        f.write(";".join(RAW_SCHEMAS["trans"].fieldNames()) + "\n")
        for row in source:
            f.write(";".join("" if v is None else str(v) for v in row) + "\n")
    back = read_delimited(spark, path, "trans").collect()

    # A file cannot tell a missing field from empty text, and a CR before the line feed
    # may be taken as part of the line ending; the cleaning strips it either way.
    def text(row):
        return tuple("" if v is None else str(v).rstrip("\r") for v in row)

    assert back[0].__fields__ == raw.columns
    assert sorted(map(text, back)) == sorted(map(text, source))


def test_quotes_and_spaces_are_kept(spark, scratch):
    path = os.path.join(scratch, "disp.asc")
    # Two dispositions made up for the test, one padded with spaces.
    with open(path, "w", newline="") as f:
        f.write('disp_id;client_id;account_id;type\r\n1;2;3;"OWNER"\r\n4;5;6; "owner" \r\n')
    got = sorted(tuple(r) for r in read_delimited(spark, path, "disp").collect())
    assert [r[3].rstrip("\r") for r in got] == ['"OWNER"', ' "owner" ']


def test_separator_inside_quotes(spark, scratch):
    path = os.path.join(scratch, "card.asc")
    # Two cards made up for the test: a separator inside quotes, and a missing issue date.
    with open(path, "w", newline="") as f:
        f.write('card_id;disp_id;type;issued\n1;2;"gold;x";950101 00:00:00\r\n3;\\N;"";\\N\n')
    got = sorted(tuple(r) for r in read_delimited(spark, path, "card").collect())
    assert got == [(1, 2, '"gold;x"', "950101 00:00:00\r"), (3, None, '""', None)]
