"""Parsing of web archive (WARC, ISO 28500) records and their HTTP messages into columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.evaluation import evaluate_once

# Query parameters that track a visit and do not identify a resource.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"

# URL groups: scheme, userinfo, host and port, path, query. Unreserved characters need no escaping.
_URL_PATTERN = (
    r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)([^/?#\s]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
)
_ESCAPE = "%[0-9A-Fa-f]{2}"
_UNRESERVED = "[A-Za-z0-9._~-]"

_HEADER_TERMINATOR = "\r\n\r\n"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse each uncompressed binary ``record`` into columns.

    The output has ``record_id``, ``warc_type``, ``profile``, ``url``, ``captured_at`` and
    ``payload_digest``, plus the HTTP ``status``, ``headers`` and ``payload``. Missing or malformed
    values are null, except ``headers``, which is an empty array. Other columns are ignored.
    """
    record = F.col("record").cast("binary")
    header_blocks = F.split(
        F.substring_index(record.cast("string"), _HEADER_TERMINATOR, 2),
        _HEADER_TERMINATOR,
    )
    split_df = raw_df.select(
        record.alias("record"), evaluate_once(header_blocks).alias("heads")
    )
    warc_header = F.get("heads", 0)
    http_header = F.ifnull(F.get("heads", 1), F.lit(""))

    def get_warc_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all(warc_header, F.lit(rf"\n(?i:{name}):[ \t]*(\S+)")), 0
        )

    def get_header_end(num_blocks: int) -> Column:
        prefix = F.substring_index(
            record.cast("string"), _HEADER_TERMINATOR, num_blocks
        )
        return F.octet_length(prefix) + len(_HEADER_TERMINATOR)

    lines = F.regexp_extract_all(
        F.regexp_replace(http_header, r"\r\n[ \t]+", " "), F.lit(r"\n([^\r\n]+)")
    )
    headers = F.transform(
        F.filter(lines, lambda line: line.contains(":")),
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value"),
        ),
    )
    payload_length = get_warc_field("Content-Length").try_cast("int") - (
        get_header_end(2) - get_header_end(1)
    )
    return split_df.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        get_warc_field("WARC-Type").alias("warc_type"),
        get_warc_field("WARC-Profile").alias("profile"),
        F.btrim(get_warc_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        F.regexp_extract(http_header, r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        headers.alias("headers"),
        F.substring(record, get_header_end(2) + 1, payload_length).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the named header, or null. ``name`` must be lower case."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL (RFC 3986, section 6), or null for a relative URL.

    The scheme and host are lower-cased, unnecessary escapes are decoded and the rest upper-cased,
    ``.`` and ``..`` are resolved, an empty path becomes ``/`` and query parameters are sorted. The
    default port, the fragment and tracking parameters are dropped. Userinfo keeps its case.
    """

    def get_component(group: int) -> Column:
        return F.regexp_extract(F.rtrim(url), _URL_PATTERN, group)

    origin = F.concat(
        F.lower(get_component(1)), get_component(2), F.lower(get_component(3))
    )
    origin = F.regexp_replace(
        origin, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2"
    )
    path = _remove_dot_segments(_normalize_percent_encoding(get_component(4)))
    params = F.split(_normalize_percent_encoding(get_component(5)), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(filtered_params), "&"), r"^(?=.)", "?"
    )
    return F.concat(F.nullif(origin, F.lit("")), path, query)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        hex_digits = F.upper(F.substring(part, 2, 2))
        rest = F.substr(part, F.lit(4))
        decoded = F.char(F.conv(hex_digits, 16, 10).cast("int"))
        normalized = F.when(decoded.rlike(_UNRESERVED), decoded).otherwise(
            F.concat(F.lit("%"), hex_digits)
        )
        return F.when(part.rlike(f"^{_ESCAPE}"), F.concat(normalized, rest)).otherwise(
            part
        )

    return F.array_join(
        F.transform(F.split(text, f"(?={_ESCAPE})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.concat(F.lit("/"), F.array_join(resolved, "/"))
