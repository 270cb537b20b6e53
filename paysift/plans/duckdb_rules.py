"""The cleaning rules spelled in DuckDB SQL, for the reference SQL of the queries.

Each function takes a SQL expression and returns a SQL expression; the
reference SQL constants beside each query are built from them, so a rule is
written once for DuckDB as it is once for Spark in ``paysift.functions``.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def jtrim(x: str) -> str:
    """Strip characters U+0000..U+0020 from both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def key_upper(x: str) -> str:
    return f"upper({jtrim(f'coalesce({x}, {chr(39)}{chr(39)})')})"


def key_text(x: str) -> str:
    return jtrim(f"coalesce({x}, '')")


def cents(x: str) -> str:
    t = f"replace(replace(replace(replace({jtrim(x)}, '\"', ''), '$', ''), ' ', ''), ',', '')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') "
        f"THEN try_cast(try_cast({t} AS DECIMAL(20,2)) * 100 AS BIGINT) END)"
    )


def spend(x: str) -> str:
    t = jtrim(f"replace({x}, '$', '')")
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN try_cast({t} AS DECIMAL(18,6)) END)"


def _title(s: str) -> str:
    collapsed = rf"rtrim(regexp_replace(lower({s}), '[\t\n\x0b\f\r ]+', ' ', 'g'), ' ')"
    return (
        f"array_to_string(list_transform(string_split({collapsed}, ' '), "
        f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"
    )


def channel(x: str) -> str:
    u = f"upper(replace({jtrim(x)}, '\"', ''))"
    return (
        f"(CASE WHEN {x} IS NULL OR {jtrim(x)} = '' THEN 'Unknown Transaction' "
        f"WHEN contains({u}, 'TRANSACTION') THEN {_title(u)} "
        f"WHEN {u} IN ('Y', 'YES', 'TRUE', '1') THEN 'Chip Transaction' "
        f"WHEN {u} IN ('N', 'NO', 'FALSE', '0') THEN 'Swipe Transaction' "
        f"WHEN {u} = 'ONLINE' THEN 'Online Transaction' "
        f"WHEN {u} = 'CONTACTLESS' THEN 'Contactless Transaction' "
        f"WHEN {u} IN ('NULL', 'N/A', '') THEN 'Unknown Transaction' "
        f"ELSE {_title(u + chr(32) + '|| ' + chr(39) + ' Transaction' + chr(39))} END)"
    )


def description(raw: str, known: str) -> str:
    """Description of a code given the dictionary match ``known`` of its stripped form."""
    return (
        f"(CASE WHEN {raw} IS NULL OR {jtrim(raw)} = '' THEN 'Unknown' "
        f"WHEN {known} IS NOT NULL THEN {known} ELSE 'MCC-' || {raw} END)"
    )


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def utc_month(ts: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {ts})) AS DATE)"


def latest_txns() -> str:
    """Subquery: latest arriving version of each transaction."""
    return "(SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1)"


def positional_lines() -> str:
    """Subquery: data lines split positionally, missing fields as ''."""
    header = "(SELECT min_by(value, source_file) FROM txn_lines WHERE line_no = 1)"
    kept = r"regexp_replace(value, ',+$', '')"
    parts = f"CASE WHEN {kept} = '' THEN []::VARCHAR[] ELSE string_split({kept}, ',') END"
    fields = ", ".join(
        f"coalesce(p[{i + 1}], '') AS {name}"
        for name, i in (("client_id", 2), ("amount", 4), ("use_chip", 5), ("merchant_city", 7), ("merchant_state", 8), ("mcc", 10))
    )
    return (
        f"(SELECT line_id, len(p) AS n_fields, {fields} FROM "
        f"(SELECT line_id, {parts} AS p FROM txn_lines WHERE value IS DISTINCT FROM {header}))"
    )


HEADER = "id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors"
FIELDS = HEADER.split(",")


def _unquote(tok: str) -> str:
    body = (
        f"CASE WHEN starts_with({tok}, '\"') "
        f"THEN replace(regexp_replace({tok}, '^\"((?:[^\"]|\"\")*)\"?', '\\1'), '\"\"', '\"') ELSE {tok} END"
    )
    return f"nullif({body}, '')"


def validated_lines() -> str:
    """Subquery: non-header lines with the twelve quoted fields, n_fields and reason."""
    v = r"regexp_replace(value, '\r$', '')"
    tokens = f"regexp_extract_all(',' || v, ',(\"(?:[^\"]|\"\")*\"?[^,]*|[^,]*)', 1)"
    fields = ", ".join(f"{_unquote(f'tok[{i + 1}]')} AS {name}" for i, name in enumerate(FIELDS))
    parsed = (
        f"SELECT line_id, source_file, line_no, value, {jtrim('v')} = '' AS blank, {fields}, "
        f"CAST(len(tok) AS INTEGER) AS n_fields FROM (SELECT *, {tokens} AS tok FROM "
        f"(SELECT *, {v} AS v FROM txn_lines) WHERE v <> '{HEADER}')"
    )
    reason = (
        "CASE WHEN blank THEN 'blank' WHEN n_fields < 12 THEN 'short' "
        "WHEN NOT coalesce(regexp_full_match(id, '[+-]?[0-9]+'), false) OR try_cast(id AS BIGINT) IS NULL THEN 'bad_id' "
        f"WHEN {parsed_date('date')} IS NULL THEN 'bad_date' "
        f"WHEN {cents('amount')} IS NULL THEN 'bad_amount' END"
    )
    return f"(SELECT *, {reason} AS reason FROM ({parsed}))"


def parsed_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def as_bigint(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS BIGINT) END)"
