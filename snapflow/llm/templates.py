"""Normalize text to a template by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.text import extract_matches

_TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}|[\p{Sc}%°]"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, angle, percentage and currency.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees % percent $ € £ ¥ cent cents dollar dollars euro euros yen
""".split()
# Words that commonly start a sentence or question, so are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a an the this that these those he she it we you they his her their each every if when what which
    who why how where in on at for of to from by with after before and but or so then there is are
    was were do does did can find calculate compute suppose given let
""".split()


def with_template(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column with two equal-length arrays: lowercase `tokens` and `template`.

    Punctuation is dropped. A word is treated as a name if it starts with an uppercase letter
    followed by a lowercase one, unless it is a number, a unit or a common sentence opener.
    """

    def mask_token(raw_token: Column, token: Column) -> Column:
        is_name = (raw_token != token) & ~token.isin(SENTENCE_OPENERS)
        return (
            F.when(F.ascii(token).between(ord("0"), ord("9")), "<number>")
            .when(token.isin(NUMBER_WORDS), "<number>")
            .when(token.isin(UNITS), "<unit>")
            .when(is_name & raw_token.rlike(r"^\p{Lu}\p{Ll}"), "<name>")
            .otherwise(token)
        )

    return (
        df.withColumn("written", extract_matches(text_col, _TOKEN))
        .withColumn("tokens", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "tokens", mask_token))
        .drop(text_col, "written")
    )


def is_placeholder(template_token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return template_token.startswith("<")
