"""Licence scan: which documents are, as a whole, the text of a known licence.

Copies of a licence differ in case, punctuation, line breaks, the copyright
line and a few spellings. All of that is normalised away, and the digest of
what is left is joined to the digests of known licences. Only ids and digests
are compared, never pairs of texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.llm.arrays import unused_name

# Spellings that mean the same in a licence; the right one stands for both.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "sub licence": "sublicense",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
}
# Notices that belong to a licence's own text; a line break may fall anywhere in them. Blanks are
# taken possessively, here and below, so no two parts of a pattern compete for a long run of them.
OWN_NOTICE = (
    r"copyright\s*+(\(c\)([\d,\s]++free\s++software\s++foundation,\s*+inc\b|\s*+(<?(year|19yy|19xx)>?\s++<?name\s++of\s++author>?|_++[\s_]*+))"
    r"|\[yyyy\]\s++\[name\s++of\s++copyright\s++owner\])"
)
# Words that follow "copyright" where a line of running text begins with it; any other word names a holder.
NO_HOLDER = (
    r"(and|are|disclaimer|doctrines|holders?|if|interest|laws?|licen[cs]es?|notices?|of|on|or|owners?|ownership|permission"
    r"|resulting|statement|treaty|the\s+(library|software|program))\b"
)
ITEM_C = r"\s*(you\s|the\s+licenses|representations|under\s|affirmer)"  # how items (c) of licences begin
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(copyright\s*+(\(c\)|©|<|\[|\d{4}|by )|copyright[ \t:]+(?!" + NO_HOLDER + r")\p{L}|©|\(c\) (?!" + ITEM_C + r"))[^\n]*$"
    r"|^[ \t]*all rights reserved[. \t]*$"
)
TITLE = r"^\s*+[^\n]{0,40}licen[cs]e( \([^\n]{1,12}\))?[ \t]*\n"


def canonical(text: Column) -> Column:
    """The words of a licence text in lower case, without title and copyright lines, in one spelling."""
    out = F.regexp_replace(F.lower(text), OWN_NOTICE, " ")
    out = F.regexp_replace(F.regexp_replace(out, COPYRIGHT_LINE, " "), TITLE, "")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for word, same in SPELLINGS.items():
        out = _word(out, word, same)
    return out


def _word(text: Column, word: str, same: str) -> Column:
    """Replace a whole word; words are parted by single spaces, so no pattern is needed."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.trim(F.replace(padded, F.lit(f" {word} "), F.lit(f" {same} ")))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts that come with this package, as (license, text)."""
    folder = Path(__file__).parent / "license_texts"
    return spark.createDataFrame([(p.stem, p.read_text()) for p in sorted(folder.glob("*.txt"))], "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``license``: the name of the licence that a whole text is, else null.

    known: (license, text). If two known texts are alike after normalising, the
    first name counts. Null texts, and texts without a letter or digit, are no
    licence. A column named license is replaced. Repeated rows stay repeated.
    """
    key = unused_name(docs, "digest")
    names = known.select("license", digest(F.col("text")).alias(key)).where(canonical(F.col("text")) != "")
    names = names.groupBy(key).agg(F.min("license").alias("license"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "license"]
    marked = docs.select(*columns, digest(F.col(text)).alias(key))
    return marked.join(names, key, "left").drop(key)
