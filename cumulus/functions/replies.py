"""Reading chat-completion replies.

A reply is a JSON body whose ``choices[0].message.content`` holds the
model's text, either as a string or as a list of parts.  The model is asked
for a JSON array of day objects but may wrap it in a code fence, in prose
or in another object.  Everything here is a column expression evaluated in
the JVM, except the strict JSON test, which runs as a Python function (Spark's
JSON readers accept single quotes and trailing text).  It takes plain rows, since
Spark sends those in small batches: an Arrow batch holds 10,000 replies at once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FENCE = "```"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_document(text: Column | str) -> Column:
    """The variant of a text that is one JSON value and nothing else, or null.

    The parser ignores what follows the first value.  Whatever that is, it cannot
    both continue an array and close an object, so the text has to parse as the only
    element of an array and as a member.
    """
    text = _col(text)
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$",
                              "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(F.size(alone) == 1, F.try_variant_get(member, "$.v", "variant"))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _texts(array_json: Column) -> Column:
    """The elements of a JSON array as texts: a string's own value, else its JSON.

    Numbers keep their point and objects the order of their members, unlike in a
    variant.
    """
    return F.from_json(array_json, "array<string>")


def reply_content(response: Column | str) -> Column:
    """``choices[0].message.content`` of a reply body as a variant.

    SQL null when the body is not valid JSON or has no such member; a
    variant null when the member is JSON null.
    """
    body = json_document(response)
    return F.try_variant_get(body, "$.choices[0].message.content", "variant")


def content_kind(content: Column) -> Column:
    """``absent``, ``null``, ``string``, ``parts`` (an array) or ``other``."""
    kind = _kind(content)
    return (F.when(content.isNull(), "absent")
            .when(F.is_variant_null(content), "null")
            .when(kind == "STRING", "string")
            .when(kind.startswith("ARRAY"), "parts")
            .otherwise("other"))


def content_text(content: Column, response: Column | str) -> Column:
    """The content as one text.

    A string is kept as is.  A list of parts is concatenated in order with
    no separator: an object contributes its ``text`` member (empty if
    absent, JSON text if not a string), a string itself, anything else its
    JSON text.  Other kinds give null.
    """
    body = F.from_json(_col(response), "choices array<struct<message:struct<content:string>>>")
    text = F.get(body["choices"], F.lit(0))["message"]["content"]
    texts = _texts(text)

    def part_text(part: Column, at: Column) -> Column:
        own = F.coalesce(F.get(texts, at), F.lit("null"))
        member = F.try_variant_get(part, "$.text", "variant")
        from_object = F.when(member.isNull(), F.lit("")).otherwise(
            F.coalesce(F.from_json(own, "text string")["text"], F.lit("null")))
        return F.when(_kind(part).startswith("OBJECT"), from_object).otherwise(own)

    joined = F.array_join(F.transform(F.try_variant_get(content, "$", "array<variant>"), part_text), "")
    kind = content_kind(content)
    return (F.when(kind == "string", F.variant_get(content, "$", "string"))
            .when(kind == "parts", joined))


def flatten_content(response: Column | str) -> Column:
    """struct(content_kind, content_text) of a reply body."""
    content = reply_content(response)
    return F.struct(content_kind(content).alias("content_kind"),
                    content_text(content, response).alias("content_text"))


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def _finite(text: str) -> float:
    number = float(text)
    if math.isinf(number):
        raise ValueError(f"not a JSON number that can be written back: {text}")
    return number


def _strict_array(text):
    """The compact JSON of ``text`` if it is a strict JSON array, else None.

    Arrays nested too deeply to read, numbers beyond any double and unpaired
    surrogates are rejected too.
    """
    if text is None:
        return None
    try:
        parsed = json.loads(text, parse_constant=_reject_constant, parse_float=_finite)
        written = json.dumps(parsed, ensure_ascii=False, separators=(",", ":"))
        written.encode()
    except (ValueError, RecursionError):
        return None
    return written if isinstance(parsed, list) else None


@F.udf(returnType=StringType(), useArrow=False)
def first_json_array(whole: str | None, sliced: str | None) -> str | None:
    """The first of two candidate texts that is a strict JSON array, as
    canonical JSON; null when neither is."""
    found = _strict_array(whole)
    return _strict_array(sliced) if found is None else found


# Spark repeats a deterministic function in every filter on its result, each time with
# Python processes and copies of the texts of its own.
first_json_array = first_json_array.asNondeterministic()


def strip_fence(text: Column | str) -> Column:
    """Trim; drop a leading code fence with its whole first line and a
    trailing fence, then trim again."""
    t = F.trim(_col(text), F.lit(" \t\n\r\f\u000b"))
    fenced = t.startswith(FENCE)
    newline = F.instr(t, "\n")
    body = F.when(newline > 0, F.substr(t, newline + 1)).otherwise(t)
    body = F.when(body.endswith(FENCE),
                  F.substr(body, F.lit(1), F.length(body) - 3)).otherwise(body)
    body = F.trim(body, F.lit(" \t\n\r\f\u000b"))
    return F.when(fenced, body).otherwise(t)


def bracket_slice(text: Column) -> Column:
    """Text from the first ``[`` to the last ``]``; null when there is none."""
    start = F.instr(text, "[")
    end = F.length(text) - F.instr(F.reverse(text), "]") + 1
    has = (start > 0) & (F.instr(text, "]") > 0) & (end > start)
    return F.when(has, F.substr(text, start, end - start + 1))


def extract_json_array(text: Column | str) -> Column:
    """The JSON array inside free-form model text, as canonical JSON.

    The cleaned text itself if it is a strict JSON array, else the slice
    from its first ``[`` to its last ``]`` if that is one, else null.
    """
    cleaned = strip_fence(text)
    return first_json_array(cleaned, bracket_slice(cleaned))


def object_members(array_json: Column | str, names: Sequence[str]) -> Column:
    """For each element of a JSON array text, a struct of its members ``names`` as texts.

    A string member is kept exactly; absent or JSON null gives null; any
    other value gives its JSON text.  An element that is no object gives null.
    """
    elements = F.try_variant_get(F.try_parse_json(_col(array_json)), "$", "array<variant>")
    schema = ", ".join(f"{name} string" for name in names)
    return F.transform(_texts(_col(array_json)), lambda text, at: F.when(
        _kind(F.get(elements, at)).startswith("OBJECT"), F.from_json(text, schema)))
