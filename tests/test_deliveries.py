"""Test CSV parsing of delivered files against a character-by-character reference parser."""

from itertools import product

from flowlens.sources.deliveries import parse_file_lines


def parse_csv_line(line):
    """Return the fields of a CSV line, or ``None`` if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_parsing_matches_reference_for_all_short_lines(frame):
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('a", ', repeat=length)
    ]
    files = [
        (width, "\r\n".join([",".join("xyz"[:width]), *lines])) for width in (1, 2, 3)
    ]
    parsed_rows = (
        parse_file_lines(frame(files, "width int, content string"))
        .filter("record_no > 0")
        .toArrow()
        .to_pylist()
    )
    assert len(parsed_rows) == 3 * len(lines)
    for row in parsed_rows:
        fields = parse_csv_line(lines[row["record_no"] - 1])
        assert row["fields"] == (
            fields if fields and len(fields) == row["width"] else None
        ), row["raw_text"]
