"""Reading the out-of-stock service's response bodies, all on the JVM.

A body is parsed once into a VARIANT with ``try_parse_json``; a body that
is not complete JSON (an HTML error page, text cut off mid-way) gives NULL.
The elements of an array body are then read by their own JSON types, so a
product id given as the number 105 or the string "105" is the integer 105,
while 1.5, "x1" or an id missing altogether is no id at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The exact text of the service's answer for a day without out-of-stock items.
NO_DATA_MESSAGE = "No out_of_stock items for this date"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def with_repeated_fields(responses: DataFrame) -> DataFrame:
    """``responses``, whose session now reads JSON with a repeated field name as
    the complete JSON that it is (the last one counts).  Spark offers this as a
    session setting only and looks at it when a query runs."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses


def parsed(body: Column | str) -> Column:
    """The body as a VARIANT, NULL when it is not complete JSON.

    Parsing stops after the first value, so the body is parsed inside a list,
    where it has to be the only element, and inside an object, where the field
    after it has to be reached: text behind the JSON breaks one of the two.
    """
    text = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit(',"end":0}')))
    complete = (F.size(elements(listed)) == 1) & F.try_variant_get(followed, "$.end", "int").isNotNull()
    return F.when(complete, F.try_variant_get(listed, "$[0]", "variant"))


def json_kind(variant: Column) -> Column:
    """'array', 'object', another JSON type in lower case, or NULL."""
    return F.lower(F.split_part(F.schema_of_variant(variant), F.lit("<"), F.lit(1)))


def elements(variant: Column) -> Column:
    """The elements of an array body as array<variant>, NULL otherwise."""
    return F.try_variant_get(variant, "$", "array<variant>")


def _field(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "variant")


def integer_field(element: Column, name: str, digit_strings: bool) -> Column:
    """A field as bigint when it is a JSON integer (or, with
    ``digit_strings``, a string of decimal digits); NULL otherwise."""
    value = _field(element, name)
    kind = F.schema_of_variant(value)
    as_int = F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
    if not digit_strings:
        return as_int
    text = F.try_variant_get(value, "$", "string")
    as_text = F.when((kind == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return F.coalesce(as_int, as_text)


def date_field(element: Column, name: str) -> Column:
    """A string field of form yyyy-mm-dd that is a real date, else NULL."""
    value = _field(element, name)
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")
    )


def is_object(element: Column) -> Column:
    return F.coalesce(F.schema_of_variant(element).startswith("OBJECT"), F.lit(False))
