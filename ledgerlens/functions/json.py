"""Strict reading of JSON arrays, element by element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_elements(body: Column) -> Column:
    """The elements of a JSON array, each as its own JSON text; NULL for
    anything else, blanks and line feeds around the array aside.

    ``from_json`` ignores text after a value and gives up a whole array for one
    element of another type. So the text is parsed twice: as a member of an
    object, and as an element of an array. Text that isn't exactly one array
    breaks one of the two, or makes several elements. As strings, the elements
    can be parsed one by one.
    """
    member = F.from_json(F.concat(F.lit('{"d":'), body, F.lit("}")), "d array<string>")["d"]
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    return F.when(alone, member)
