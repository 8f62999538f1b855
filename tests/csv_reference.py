"""A plain-Python CSV reader that keeps quoted-empty apart from unquoted-empty, for tests."""

from __future__ import annotations

import re
from decimal import Decimal, ROUND_HALF_UP

PLAIN_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def parse_records(text: str):
    """Yield lists of fields; an unquoted empty field is None, a quoted one ''."""
    i, n = 0, len(text)
    record, field, quoted, in_quotes = [], [], False, False
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                field.append(ch)
        elif ch == '"':
            in_quotes, quoted = True, True
        elif ch == ",":
            record.append("".join(field) if (field or quoted) else None)
            field, quoted = [], False
        elif ch == "\n":
            record.append("".join(field) if (field or quoted) else None)
            yield record
            record, field, quoted = [], [], False
        else:
            field.append(ch)
        i += 1
    if field or quoted or record:
        record.append("".join(field) if (field or quoted) else None)
        yield record


def catalog_rows(files: dict[str, list[str]]):
    """files: name -> lines in order. Rows as (file_name, id, title, price, description, category, image, rating)."""
    out = []
    for name, lines in files.items():
        records = list(parse_records("\n".join(lines)))
        for rec in records[1:]:
            if rec == [None]:
                continue
            rec = (rec + [None] * 7)[:7]
            rid = rec[0].strip() if rec[0] is not None else None
            try:
                rid = int(rid) if rid is not None else None
            except ValueError:
                rid = None
            price = rec[2]
            if price is not None and PLAIN_DECIMAL.fullmatch(price):
                d = Decimal(price).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                price = d if abs(d) < Decimal("100000000") else None
            else:
                price = None
            out.append((name, rid, rec[1], price, *rec[3:7]))
    return out
