"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test the Spark jobs.

Each ``<job>.sql`` file is one query over the input tables registered as views (``bronze_trips``,
``topic_log``, ``export_lines``). Files may name two shared relations, which :func:`reference_sql`
supplies as leading CTEs: ``silver_trips`` (the cleaned trip table) and ``landed_topic`` (topic
messages landed into the 24 text fields). A few placeholders stand for expressions that recur:

* ``{num:c}``  the trimmed text of ``c`` read as a number, named ``num_c``
* ``{time:c}`` the trip time text ``c`` parsed as a wall-clock timestamp
* ``{company_key:c}`` and ``{payment_key:c}`` the folded grouping keys
"""

from __future__ import annotations

import re
from importlib import resources

from tripline.functions.numbers import NUMBER_PATTERN
from tripline.schemas import TEXT_FIELDS

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _num(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END AS num_{c}"


def _time(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g') "
        f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M') "
        f"THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
    )


def _company_key(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"NULLIF(upper(regexp_replace({t}, '\\s+', ' ', 'g')), '')"


def _payment_key(c: str) -> str:
    return f"NULLIF(lower({_TRIM.format(c=c)}), '')"


_EXPANDERS = {"num": _num, "time": _time, "company_key": _company_key, "payment_key": _payment_key}


def _expand(sql: str) -> str:
    return re.sub(r"\{(num|time|company_key|payment_key):(\w+)\}", lambda m: _EXPANDERS[m.group(1)](m.group(2)), sql)


def _landed_topic() -> str:
    fields = ",\n    ".join(
        f"CASE WHEN ok THEN json_extract_string(txt, '$.\"{f}\"') END AS {f}" for f in TEXT_FIELDS
    )
    stamp = "ingestion_timestamp"
    date = (
        f"CASE WHEN regexp_matches({stamp}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)') "
        f"THEN TRY_CAST(substr({stamp}, 1, 10) AS DATE) END"
    )
    return f"""SELECT *, {date} AS ingestion_date FROM (
  SELECT "partition", "offset", "timestamp" AS kafka_record_timestamp,
    {fields}
  FROM (
    SELECT "partition", "offset", "timestamp", txt,
      coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END, false) AS ok
    FROM (SELECT *, decode(value) AS txt FROM topic_log)
  )
)"""


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


#: Jobs that use whole cleaned trips; all others pick the latest copy by the columns they name.
WHOLE_TRIPS = ("export_typed_csv", "trip_validation")


def _silver(body: str, own_name: str | None) -> str:
    """The cleaned trip table, where copies that tie are decided by the columns that ``body`` uses."""

    def tie(m: re.Match) -> str:
        name = m.group(1)
        used = own_name in WHOLE_TRIPS or re.search(rf"\b{name.removesuffix('_timestamp')}", body)
        return m.group(0) if used else "\n      trip_id DESC NULLS LAST"

    return re.sub(r"\n      (\w+) DESC NULLS LAST", tie, _raw("silver_trips"))


def expand_reference(body: str, own_name: str | None = None) -> str:
    """Expand placeholders in reference SQL text and prepend the shared relations it names."""
    body = _expand(body)
    ctes = []
    if re.search(r"\bsilver_trips\b", body) and own_name != "silver_trips":
        ctes.append(f"silver_trips AS (\n{_expand(_silver(body, own_name))}\n)")
    if re.search(r"\blanded_topic\b", body):
        ctes.append(f"landed_topic AS (\n{_landed_topic()}\n)")
    if not ctes:
        return body
    head = "WITH " + ",\n".join(ctes)
    stripped = "\n".join(ln for ln in body.splitlines() if not ln.startswith("--")).lstrip()
    if stripped[:4].upper() == "WITH":
        return head + ",\n" + stripped[4:]
    return head + "\n" + stripped


def reference_sql(name: str) -> str:
    """The full DuckDB query for job ``name``, shared relations included."""
    return expand_reference(_raw(name), own_name=name)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
