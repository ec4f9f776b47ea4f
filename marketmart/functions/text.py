"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at the first character of the text or after any character that is neither a
# letter nor a digit.
_WORD_BOUNDARY = r"(?<=[^\p{L}\p{N}])"


def title_case(text: Column) -> Column:
    """Trim spaces, lower-case, then upper-case the first letter of every word.

    Unlike Spark's ``initcap``, which only starts words after a space, a word here starts after
    any non-alphanumeric character: ``" o'neil-SMITH a&b inc. "`` gives ``"O'Neil-Smith A&B Inc."``
    and ``"3M co"`` gives ``"3m Co"``. Splitting after each boundary keeps every character, so
    joining the pieces rebuilds the text. NULL stays NULL.
    """
    pieces = F.split(F.lower(F.trim(text)), _WORD_BOUNDARY)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(p.substr(1, 1)), p.substr(F.lit(2), F.length(p)))),
        "",
    )


def normalized_name(text: Column) -> Column:
    """Comparison form of a name: spaces trimmed at both ends and upper-cased."""
    return F.upper(F.trim(text))
