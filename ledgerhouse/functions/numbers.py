"""Number expressions: rounding, English number words in both directions, amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.text import DECIMAL_PATTERN, trim_spaces

# English words for 0 to 19, in order.
SMALL_NUMBER_WORDS = [
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine",
    "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
    "seventeen", "eighteen", "nineteen",
]
# English words for the tens 20, 30, ..., 90, in order.
TENS_WORDS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
# Short-scale names of successive powers of one thousand, from 10^3 up.
SCALE_WORDS = ["thousand", "million", "billion", "trillion", "quadrillion", "quintillion"]

# Text made only of ASCII letters, spaces and hyphens, over its whole length.
WORDS_PATTERN = r"^[A-Za-z -]+\z"


def round_to_int(c: Column) -> Column:
    """Nearest integer, exact halves to the even neighbour; NULL stays NULL."""
    return F.bround(c, 0).try_cast("int")


def is_number_words(c: Column) -> Column:
    """True when the text is non-empty and only letters, spaces and hyphens; NULL for NULL."""
    return c.rlike(WORDS_PATTERN)


def number_words_key(c: Column) -> Column:
    """Vocabulary lookup key: lowercase, hyphens to spaces, drop ' and' and 'minus ', trim."""
    k = F.lower(c)
    k = F.replace(k, F.lit("-"), F.lit(" "))
    k = F.replace(k, F.lit(" and"), F.lit(""))
    k = F.replace(k, F.lit("minus "), F.lit(""))
    return F.btrim(k, F.lit(" "))


def number_words_negative(c: Column) -> Column:
    """True when the lowercased text starts with 'minus'."""
    return F.lower(c).startswith(F.lit("minus"))


def _sql_array(words) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def below_thousand_sql(v: str) -> str:
    """SQL for the words of an int expression in 1..999; NULL for 0 (skipped by concat_ws)."""
    small = _sql_array(SMALL_NUMBER_WORDS)
    tens = _sql_array(TENS_WORDS)
    return (
        f"CASE WHEN {v} > 0 THEN concat_ws(' ', "
        f"CASE WHEN {v} div 100 > 0 THEN concat(element_at({small}, CAST({v} div 100 + 1 AS INT)), ' hundred') END, "
        f"CASE WHEN {v} % 100 >= 20 THEN concat_ws(' ', element_at({tens}, CAST(({v} % 100) div 10 - 1 AS INT)), "
        f"CASE WHEN {v} % 10 > 0 THEN element_at({small}, CAST({v} % 10 + 1 AS INT)) END) "
        f"WHEN {v} % 100 > 0 THEN element_at({small}, CAST({v} % 100 + 1 AS INT)) END) END"
    )


def spell_sql(n: str) -> str:
    """SQL spelling a non-negative BIGINT column or parameter `n` in lowercase English.

    Short scale, single spaces, no hyphens, no 'and': 110015 -> 'one hundred ten
    thousand fifteen'. `n` should be a column or parameter name, not a long expression.
    """
    parts = []
    for power in range(len(SCALE_WORDS), -1, -1):
        group = f"(({n} div {10 ** (3 * power)}L) % 1000)"
        words = below_thousand_sql(group)
        if power > 0:
            words = f"CASE WHEN {group} > 0 THEN concat({words}, ' {SCALE_WORDS[power - 1]}') END"
        parts.append(words)
    return f"CASE WHEN {n} = 0 THEN 'zero' WHEN {n} > 0 THEN concat_ws(' ', {', '.join(parts)}) END"


def spell_whole_number(column_name: str) -> Column:
    """Spelling of a non-negative bigint column, by name."""
    return F.expr(spell_sql(f"`{column_name}`"))


def whole_part_of_amount(amount: Column) -> Column:
    """Whole part of the magnitude of an amount rounded to cents (half away from zero)."""
    return F.floor(F.abs(F.round(amount, 2))).try_cast("long")


def with_amount_words(df, amount_col: str, out_col: str):
    """Add out_col: the whole part of the amount spelled, 'minus ' in front when negative."""
    tmp = f"_{out_col}_whole"
    words = spell_whole_number(tmp)
    return df.withColumn(tmp, whole_part_of_amount(F.col(amount_col))).withColumn(
        out_col,
        F.when(F.round(F.col(amount_col), 2) < 0, F.concat(F.lit("minus "), words)).otherwise(words),
    ).drop(tmp)


def words_parse_sql(key: str) -> str:
    """SQL parsing a lookup key of number words into a BIGINT; NULL on an unknown word.

    Units add, 'hundred' multiplies the running group, 'thousand' closes the group.
    The result is only a candidate: callers accept it only when its spelling equals
    the key and it lies in the vocabulary range, which makes it an exact lookup.
    """
    values = {w: i for i, w in enumerate(SMALL_NUMBER_WORDS)}
    values.update({w: 20 + 10 * i for i, w in enumerate(TENS_WORDS)})
    word_map = "map(" + ", ".join(f"'{w}', {v}L" for w, v in values.items()) + ")"
    return (
        f"aggregate(split({key}, ' '), named_struct('total', 0L, 'cur', 0L, 'ok', true), "
        f"(acc, w) -> CASE "
        f"WHEN w = 'hundred' THEN named_struct('total', acc.total, 'cur', acc.cur * 100, 'ok', acc.ok) "
        f"WHEN w = 'thousand' THEN named_struct('total', (acc.total + acc.cur) * 1000, 'cur', 0L, 'ok', acc.ok) "
        f"WHEN element_at({word_map}, w) IS NOT NULL "
        f"THEN named_struct('total', acc.total, 'cur', acc.cur + element_at({word_map}, w), 'ok', acc.ok) "
        f"ELSE named_struct('total', acc.total, 'cur', acc.cur, 'ok', false) END, "
        f"acc -> CASE WHEN acc.ok THEN acc.total + acc.cur END)"
    )


def number_words_key_sql(txt: str) -> str:
    """SQL form of number_words_key."""
    return f"btrim(replace(replace(replace(lower({txt}), '-', ' '), ' and', ''), 'minus ', ''), ' ')"


def parse_decimal_amount(t: Column) -> Column:
    """Double value of decimal text (already trimmed); NULL otherwise."""
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def amount_text_kind(raw: Column) -> Column:
    """Classify an amount text: 'blank', 'words', 'decimal' or 'error'."""
    t = trim_spaces(raw)
    return (
        F.when(raw.isNull() | (t == ""), F.lit("blank"))
        .when(is_number_words(t), F.lit("words"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("decimal"))
        .otherwise(F.lit("error"))
    )
