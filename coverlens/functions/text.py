"""SQL expressions for codes, flags and character sets."""

from coverlens.functions.sql import literal


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return f"({text} RLIKE {literal(rf'\A(?:{pattern})\z')})"


def to_latin1(text: str) -> str:
    """Replace non-Latin-1 characters with '?' and convert empty strings to null."""
    is_ascii = f"octet_length({text}) = char_length({text})"
    replaced = f"regexp_replace({text}, {literal(r'[^\x00-\xFF]')}, '?')"
    return f"CASE WHEN {text} = '' THEN NULL WHEN {is_ascii} THEN {text} ELSE {replaced} END"


def parse_yes_no(text: str) -> str:
    """Parse 'Y' as true, 'N' as false and anything else as null."""
    return f"CASE {text} WHEN 'Y' THEN true WHEN 'N' THEN false END"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def product_family(product_code: str) -> str:
    """Extract the product family: the first four characters of the product code."""
    return f"left({product_code}, 4)"


def code_pseudonym(main_product_code: str) -> str:
    """Return a stable main product pseudonym, such as 'Product 07' for G007; null for a null code."""
    return f"concat('Product ', substring({main_product_code}, 3, 2))"
