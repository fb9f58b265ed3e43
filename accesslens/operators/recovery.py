"""Win back requests that curation dropped although their payload tells when they happened.

Four forms of payload are understood: a JSON object whose time is in
milliseconds since 1970 (``epoch``), an array of exactly one JSON object
(``array``), the beginning of a JSON object that breaks off (``cut``), and a
line of a web server's own log (``line``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import payload
from accesslens.functions.eventtime import parse_event_time, utc_date
from accesslens.operators.ingest import observed
from accesslens.schemas import CURATED_LOG_SCHEMA, LOG_FIELDS

# A server's log line: client, identity, user, time, request, status and bytes sent.
SERVER_LINE = r'^(\S+) \S+ \S+ \[([^\]]+)\] "[A-Z]+ (.*) HTTP/[0-9.]+" ([0-9]+|-) ([0-9]+|-)$'
SERVER_TIME = "dd/MMM/yyyy:HH:mm:ss Z"

_TOKEN = re.compile(
    r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"'
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![0-9.eE+-])|true|false|null|[{}\[\],:]"
)
# What is left of a string, number or word when the text ends inside it.
_BROKEN_TOKEN = re.compile(
    r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*(?:\\(?:u[0-9a-fA-F]{0,3})?)?'
    r"|-|-?(?:0|[1-9][0-9]*)(?:\.|(?:\.[0-9]+)?[eE][+-]?)|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?"
)
_SPACE = re.compile(r"[ \t\n\r]*")


def finished_fields(text: str | None) -> str | None:
    """The fields of a broken-off JSON object that a comma follows, closed to an object.

    NULL if the text is not the beginning of a JSON object, is a whole one, or
    has no such field.
    """
    if text is None:
        return None
    open_brackets, wanted, last = "", "{", None
    at = _SPACE.match(text).end()
    while at < len(text):
        token = _TOKEN.match(text, at)
        kind = token[0] if token and token[0] in "{}[],:" else "text" if text[at] == '"' else "word"
        if kind == "text" and "key" in wanted:
            kind = "key"
        elif kind in ("text", "word", "{", "[") and "value" in wanted:
            open_brackets += kind if kind in "{[" else ""
            kind = "value"
        if kind not in wanted.split():
            return None
        if not token:
            return text[:last] + "}" if last and _BROKEN_TOKEN.fullmatch(text, at) else None
        if kind == "," and open_brackets == "{":
            last = at
        if token[0] == "{":
            open_brackets += "{" if kind == "{" else ""
            wanted = "key }"
        elif token[0] == "[":
            wanted = "value ]"
        elif kind == "key":
            wanted = ":"
        elif kind == ":":
            wanted = "value"
        elif kind == ",":
            wanted = "key" if open_brackets[-1] == "{" else "value"
        else:
            open_brackets = open_brackets[:-1] if kind in "}]" else open_brackets
            if not open_brackets:
                return None
            wanted = ", }" if open_brackets[-1] == "{" else ", ]"
        at = _SPACE.match(text, token.end()).end()
    return text[:last] + "}" if last else None


def _unless_dash(text: Column) -> Column:
    return F.when(text != "-", text)


def recover_messages(dropped: DataFrame) -> DataFrame:
    """Requests won back from dropped messages: position, ``form`` and the curated columns.

    ``dropped`` holds ``partition, offset, payload_text`` and ``is_object``,
    which tells whether the text is a JSON object. Fields follow the rules of
    message parsing; a time is one that curation accepts, or 1 to 13 digits,
    which are milliseconds. Fields that a form lacks are NULL, as is a ``-`` in
    a server's line. Messages of any other form, or without a time, stay out.
    """
    text = F.col("payload_text")
    cut = F.udf(finished_fields, "string", useArrow=True)
    broken = ~F.col("is_object") & text.rlike(r"^[ \t\n\r]*\{")
    form = (
        F.when(F.col("is_object"), "epoch")
        .when(text.rlike(r"^[ \t\n\r]*\["), "array")
        .when(broken, "cut")
        .when(text.rlike(SERVER_LINE), "line")
    )
    inner = F.regexp_extract(text, r"(?s)^[ \t\n\r]*\[(.*)\][ \t\n\r]*$", 1)
    json = F.when(F.col("form") == "epoch", text).when(F.col("form") == "array", inner).when(F.col("form") == "cut", F.col("finished"))
    known = dropped.withColumn("finished", cut(F.when(broken, text))).withColumn("form", form).where("form is not null")
    texts = known.select("partition", "offset", "form", "payload_text", json.cast("binary").alias("json"))
    read = observed(payload.with_log_fields(observed(texts, "recoverable"), value="json"), "recoverable_fields")

    part = {name: _unless_dash(F.regexp_extract(text, SERVER_LINE, i)) for i, name in enumerate(("ip", "time", "endpoint", "status_code", "bytes_sent"), 1)}
    stamp = F.col("field_timestamp")
    millis = F.when(stamp.rlike(r"^[0-9]{1,13}\z"), F.timestamp_millis(stamp.try_cast("bigint")))
    line = F.col("form") == "line"
    when = F.when(line, F.try_to_timestamp(part["time"], F.lit(SERVER_TIME))).otherwise(F.coalesce(parse_event_time(stamp), millis))
    types = {field.name: field.dataType for field in CURATED_LOG_SCHEMA}
    fields = [
        F.when(line, part[name].try_cast(types[name]) if name in part else None).otherwise(F.col(f"field_{name}")).alias(name)
        for name in LOG_FIELDS[1:]
    ]
    found = observed(read.select("partition", "offset", "form", when.alias("timestamp"), *fields), "recovered_times")
    found = found.where("timestamp is not null")
    return found.withColumn("event_date", utc_date(F.col("timestamp")))


def rows_to_add(recovered: DataFrame, curated: DataFrame, table: DataFrame) -> DataFrame:
    """Recovered rows that a curated table still lacks, each as often as it is missing.

    The table should hold a row as often as messages give it: ``curated`` ones
    and ``recovered`` ones. Rows of a run that ended early are thus completed, and
    a rerun adds nothing. All three have the curated columns.
    """
    names = CURATED_LOG_SCHEMA.names
    sides = [side.select(*names, F.lit(i).alias("side")) for i, side in enumerate((recovered, curated, table))]
    same = [F.col(f"l.{n}").eqNullSafe(F.col(f"r.{n}")) for n in names]
    wanted = recovered.select(names).distinct()
    others = sides[1].unionByName(sides[2]).alias("l").join(wanted.alias("r"), same, "left_semi")
    counts = sides[0].unionByName(others).groupBy(names).agg(*(F.count_if(F.col("side") == i).alias(f"n{i}") for i in range(3)))
    missing = F.least("n0", F.col("n0") + F.col("n1") - F.col("n2")).cast("int")
    return counts.where(missing > 0).select(*names, F.explode(F.array_repeat(F.lit(0), missing)).alias("copy")).drop("copy")
