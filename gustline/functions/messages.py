"""Message payload expressions: JSON encoding, decoding and shape checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.schemas import SIGNALS_TABLE

# What Spark's parser would accept beyond JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Stands before a bare number while it is a string: a character for private use, which no message holds.
_NUMBER_MARK = "\uf8ff"

# How dates and instants must be written in an envelope.
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_SHAPES = {
    T.DateType(): rf"\A{_DAY}\z",
    T.TimestampType(): rf"\A{_DAY}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})\z",
}

# Only the member that makes an object an envelope.
_SIGNALS_ONLY = T.StructType([T.StructField("signals", T.MapType(T.StringType(), T.StringType()), True)])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json(*columns) -> Column:
    """Serialise the given columns as one JSON object; null fields are left out."""
    return F.to_json(F.struct(*columns))


def payload_text(value="value") -> Column:
    """Message bytes read as UTF-8 text; bytes that are not valid UTF-8 give null."""
    return F.try_validate_utf8(_col(value).cast("string"))


def is_json_object(text) -> Column:
    """True when the text is exactly one JSON object: nothing after it, no second one, double quotes only.

    Repeated member names are allowed; `NaN` and `Infinity` are no JSON.
    """
    member = F.from_json(_as_member(_col(text)), "v string", _STRICT).getField("v")
    return F.coalesce(_is_one_value(_col(text)) & member.isNotNull(), F.lit(False))


def _is_one_value(text: Column) -> Column:
    """Whether text that starts an object is one list element.

    Spark's parser stops at the end of the first value, so the text has to be a whole list
    element here, and a whole member where it is read.
    """
    return text.rlike(r"\A\s*\{") & (F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)) == 1)


def _as_member(text: Column) -> Column:
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def _keep_numbers(text: Column) -> Column:
    """The JSON text with its bare numbers as marked strings, since Spark would rewrite 1.50 as 1.5 and 1e3 as 1000.0."""
    outside = r'(?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+'
    marked = F.regexp_replace(text, rf"(?s)\G({outside})(-?[0-9][0-9.eE+\-]*+)", f'$1"{_NUMBER_MARK}$2"')
    return F.when(text.rlike(r'(?:"\s*:|[\[,])\s*-?[0-9]'), marked).otherwise(text)


def _unmarked(value: Column) -> Column:
    """A member's text with marked numbers as they were written, those in nested objects too."""
    nested = F.regexp_replace(value, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.when(value.startswith(_NUMBER_MARK), F.substring(value, 2, 1 << 30)).when(value.contains(_NUMBER_MARK), nested).otherwise(value)


def decode_object(text, schema: T.StructType) -> Column:
    """Parse the text of exactly one JSON object into a struct of text and text-map fields.

    Malformed text, arrays and scalars give null; a member that is missing or not of its
    type is null while the others keep their values. Texts are kept exactly, those of
    bare numbers too.
    """
    wrapped = T.StructType([T.StructField("v", schema)])
    return F.when(_is_one_value(_col(text)), F.from_json(_as_member(_keep_numbers(_col(text))), wrapped, _STRICT).getField("v"))


def member_text(decoded: str, name: str) -> Column:
    """The exact text of a text field of what `decode_object` made."""
    return _unmarked(F.col(decoded).getField(name))


def decode_envelope(text, schema: T.StructType = SIGNALS_TABLE) -> Column:
    """Parse envelope text into a struct with the fields of `schema`, dates and times still as text.

    `envelope_fields` reads the dates and times. JSON null becomes a null signal value.
    """
    return decode_object(text, T.StructType([T.StructField(f.name, T.StringType() if f.dataType in _TIME_SHAPES else f.dataType) for f in schema]))


def envelope_fields(decoded: str, schema: T.StructType = SIGNALS_TABLE) -> list[Column]:
    """The columns of `schema` from a column that `decode_envelope` made.

    Dates must be yyyy-MM-dd and times ISO-8601 with an offset or Z; numbers,
    bare years and local times are no instants and give null.
    """
    def field(f: T.StructField) -> Column:
        value, shape = F.col(decoded).getField(f.name), _TIME_SHAPES.get(f.dataType)
        if not shape:
            marked = F.exists(F.map_values(value), lambda v: v.contains(_NUMBER_MARK))
            return F.when(marked, F.transform_values(value, lambda _, v: _unmarked(v))).otherwise(value).alias(f.name)
        read = value.try_cast(f.dataType)
        if f.dataType == T.TimestampType():  # the cast wants seconds
            read = F.coalesce(read, F.try_to_timestamp(value, F.lit("yyyy-MM-dd'T'HH:mm[XXX][XX]")))
        return F.when(value.rlike(shape), read).alias(f.name)
    return [field(f) for f in schema]


def json_keys(text) -> Column:
    """Member names of the text's outermost JSON object; null unless it is one."""
    return F.when(is_json_object(text), F.json_object_keys(_col(text)))


def has_signals_object(text) -> Column:
    """True when the JSON object holds a member 'signals' that is an object."""
    return F.from_json(_col(text), _SIGNALS_ONLY, _STRICT).getField("signals").isNotNull()


def message_shape(text) -> Column:
    """'envelope', 'raw' or 'other' for a payload's UTF-8 text."""
    keys = json_keys(text)
    return (F.when(keys.isNull(), F.lit("other"))
            .when(has_signals_object(text), F.lit("envelope"))
            .when(F.array_contains(keys, "Date/Time"), F.lit("raw"))
            .otherwise(F.lit("other")))


def quarantine_reason(value="value") -> Column:
    """Why a message on the signals topic is not an envelope, or null if it is."""
    v = _col(value)
    text = payload_text(v)
    return (F.when(v.isNull() | (F.length(v) == 0), F.lit("empty"))
            .when(text.isNull() | json_keys(text).isNull(), F.lit("not_json"))
            .when(~has_signals_object(text), F.lit("not_envelope")))
