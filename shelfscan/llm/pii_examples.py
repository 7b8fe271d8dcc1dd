"""Labelled sentences for bootstrapping a PII detector without annotated data. All values are synthetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from shelfscan.functions.columns import switch
from shelfscan.llm.pii_candidates import CUES, OTHER_CUES, UNITS, luhn_sum

# Placeholders: # is a digit, N a digit from 2 to 9, ~ a letter, H a hex digit and a trailing ! the Luhn check digit.
# These formats are PII in any context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~.~~~@~~~~~.org",
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~##(at)~~~~.de",
        "~~~~~~ AT ~~~~ DOT net",
        "~~~~ @ ~~~~~~~.com",
        "~.~~~~~~~~{at}~~~.~~~~~~{dot}fr",
    ),
    "ip": (
        "1##.N#.1##.N",
        "N#.1##.N#.1##",
        "2001:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "fe80::HHHH:HHH:HHHH",
        "2HHH:HHH::H",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "37## ###### ####!",
        "5###.####.####.###!",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# N## #######",
        "+N#N########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "(0N#) ########",
        "0N# #### ####",
        "0N##/#######",
    ),
}
# These formats are PII only after a cue word for their kind.
AMBIGUOUS_FORMATS = {
    "card": ("34############!", "N###############", "N### #### #### ####"),
    "phone": ("N#########", "N##-####", "N## ### ###", "0N#########", "0N# #######"),
}
# These formats are never PII: dates, times, versions, amounts, codes and hashes.
HARD_NEGATIVE_FORMATS = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "20##-0N-2# 1#:3#:0#",
    "1#:2#:4#",
    "19##-20##",
    "N.#.#",
    "N.1#.3##.N###",
    "N##.9##.7##.3##",
    "N ### ###",
    "N#.###.###",
    "N####.##",
    "978-#-###-#####-#",
    "N######",
    "1############",
    "1###############",
    "N#",
    "N###",
    "N## N# N N##",
    "N####################",
    "HHHH########HHHHHHHH#######HHHH",
    "~~~_##########~",
    "~~~=N#########HHHH",
    "HH:HH:HH:HH:HH:HH",
    "+N.##",
    "+N ###",
    "(19##) N#-N#",
    "N####-####",
)
FILLERS = ("", "~~~~ ~~~ ", "~~~~~~. ", "~~ ~~~~~~~, ", "~~~\n", "~~~~~: ")
CUE_SEPARATORS = (" ", ": ", ". ", " no. ", " is ", " number is ", " me on ")
TEXT_SUFFIXES = ("", ".", ", ~~~~ ~~", " ~~~ ~~~~~.", "\n~~~~", "!", ". ~~~~~~")


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``text`` and its PII ``spans``. Each text contains one value in a random format."""
    formats = [
        *(
            (kind, template, True)
            for kind, templates in UNAMBIGUOUS_FORMATS.items()
            for template in templates
        ),
        *(
            (kind, template, False)
            for kind, templates in AMBIGUOUS_FORMATS.items()
            for template in 2 * templates
        ),
        *(("", template, False) for template in HARD_NEGATIVE_FORMATS),
    ]

    def rand_int(salt: str, bound: int, *extra_cols: Column) -> Column:
        return pmod(F.hash(lit(seed), lit(salt), "id", *extra_cols), lit(bound))

    def rand_choice(salt: str, options: Sequence[object]) -> Column:
        return lit(list(options))[rand_int(salt, len(options))]

    def fill_template(col_name: str) -> Column:
        def fill_placeholder(char: Column, position: Column) -> Column:
            alphabets = {
                "#": "0123456789",
                "N": "23456789",
                "~": "abcdefghijklmnopqrstuvwxyz",
                "H": "0123456789abcdef",
            }
            sampled = {
                key: substring(
                    lit(chars), rand_int(col_name, len(chars), position) + 1, 1
                )
                for key, chars in alphabets.items()
            }
            return switch(char, sampled).otherwise(char)

        return array_join(transform(split(col_name, ""), fill_placeholder), "").alias(
            col_name
        )

    kind, template, is_unambiguous = (
        rand_choice("format", options) for options in zip(*formats)
    )
    has_pii_cue = (rand_int("cue", 3) == 0) & (kind != "")
    has_other_cue = (rand_int("cue", 3) == 1) & ~is_unambiguous
    cue = when(
        has_pii_cue,
        switch(kind, {name: rand_choice("word", cues) for name, cues in CUES.items()}),
    )
    cue = concat(
        cue.when(has_other_cue, rand_choice("word", OTHER_CUES)),
        rand_choice("cue ending", CUE_SEPARATORS),
    )
    unit = when(
        has_other_cue & (rand_int("measured", 3) == 0),
        concat(lit(" "), rand_choice("unit", UNITS)),
    )
    templates_df = spark.range(num_rows).select(
        "id",
        kind.alias("kind"),
        (is_unambiguous | has_pii_cue).alias("personal"),
        concat_ws("", rand_choice("filler", FILLERS), cue).alias("before"),
        template.alias("value"),
        concat_ws("", unit, rand_choice("ending", TEXT_SUFFIXES)).alias("after"),
    )
    filled_df = templates_df.select(
        "kind",
        "personal",
        fill_template("before"),
        fill_template("value"),
        fill_template("after"),
    )
    check_digit = pmod(
        -luhn_sum(concat(regexp_replace("value", "[^0-9]", ""), lit("0"))), lit(10)
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return filled_df.select(
        concat(
            "before", replace("value", lit("!"), check_digit.cast("string")), "after"
        ).alias("text"),
        when(col("personal"), array(span)).otherwise(array()).alias("spans"),
    )
