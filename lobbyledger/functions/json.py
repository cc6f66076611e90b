"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_fault"}


def _decode_with_envelope(text: ColumnOrName, struct_type: str) -> Column:
    """Parse ``text`` after validating its syntax inside a JSON envelope.

    The envelope has exactly its own two keys only if the text is one complete object.
    """
    envelope = F.concat(F.lit('{"content":'), text, F.lit(',"envelope_closed":{}}'))
    keys = F.map_keys(F.from_json(envelope, "map<string, struct<>>", _OPTIONS))
    is_complete = keys == F.lit(["content", "envelope_closed"])
    return F.when(is_complete, F.from_json(text, struct_type, _OPTIONS))


def decode_object(text: ColumnOrName, struct_type: str, lenient: bool = True) -> Column:
    """Parse ``text`` as ``struct_type`` in one pass; null unless it is exactly one JSON object.

    On its own, ``from_json`` returns partial results for malformed input and ignores anything after
    the first value. The text is therefore parsed in an array between two sentinels containing its
    hash. The input cannot forge them, so it is a single complete value if they directly surround it.

    The parser reports syntax errors and field type mismatches the same way. If ``lenient``, only
    those records are reparsed to distinguish the two, and a mismatch nulls the field, not the object.
    """
    text_hash = F.xxhash64(text)
    sentinel = F.concat(F.lit('{"_seal":'), text_hash.cast("string"), F.lit("}"))
    envelope = F.concat(
        F.lit('{"sealed":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    element_type = struct_type.replace("struct<", "struct<_seal: bigint, ", 1)
    parsed_envelope = F.from_json(
        envelope, f"sealed array<{element_type}>, _fault string", _OPTIONS
    )

    def extract_payload(parsed: Column) -> Column:
        before, value, after = (F.get(parsed["sealed"], index) for index in range(3))
        sentinels_match = (before["_seal"] == text_hash) & (after["_seal"] == text_hash)
        decoded = F.when(
            parsed["_fault"].isNull(),
            F.when(sentinels_match, value.dropFields("_seal")),
        )
        return (
            decoded.otherwise(_decode_with_envelope(text, struct_type))
            if lenient
            else decoded
        )

    # Wrap in a single-element array so the text is parsed once, however often the result is used.
    return F.transform(F.array(parsed_envelope), extract_payload)[0]
