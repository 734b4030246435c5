"""Standard spelling of bus body numbers.

Body numbers are painted as three letters and two to four digits but arrive
spelled in many ways (ABC1234, ABC-1234, ' abc 1234 ', ABC1234_B, ...). The
standard form is the letters, a hyphen, and the digits left-padded with zeros
to at least three: BRT53_A becomes BRT-053, KLG4590 becomes KLG-4590.

Rules, applied to non-null text:

1. upper-case and strip white space at both ends (Unicode spaces included);
2. delete every character that is not A-Z, 0-9 or white space;
3. find the leftmost run of letters followed by optional white space and
   digits, each as long as possible;
4. if found, return letters, hyphen and the padded digits, else the text of
   step 1 with its punctuation.

The rule is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense; (?U) makes \s cover no-break and other
# Unicode spaces, and the file/group/record/unit separators are added so the
# class matches what str.isspace() treats as space.
_WS = r"[\s\x1c-\x1f]"
_EDGE_SPACE = rf"(?U)^{_WS}+|{_WS}+$"
_NOT_KEPT = r"(?U)[^A-Z0-9\s\x1c-\x1f]"
_LETTERS_DIGITS = rf"(?Us)^.*?([A-Z]+){_WS}*([0-9]+).*"
_STANDARD = r"[A-Z]+-[0-9]{3,}"


def standardize_body_number(c: Column | str) -> Column:
    """Native-expression version of the body-number rule; null stays null.

    Each step names the one before it only once, since Spark evaluates an expression
    again wherever it is named, and text in standard form is returned at once.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(F.upper(c), _EDGE_SPACE, "")
    cleaned = F.regexp_replace(stripped, _NOT_KEPT, "")
    # Only a number that was found gets a hyphen; of two added zeros, those not needed go.
    found = F.regexp_replace(cleaned, _LETTERS_DIGITS, "$1-00$2")
    padded = F.regexp_replace(found, "-0{1,2}(?=[0-9]{3})", "-")
    return F.when(c.rlike(rf"^{_STANDARD}\z"), c).otherwise(
        F.coalesce(F.get(F.regexp_extract_all(padded, F.lit(_STANDARD), F.lit(0)), F.lit(0)), stripped)
    )
