"""The article data contract: field names, which of them a load requires, and
the defaults that replace nulls.

A record is a JSON object with six text fields.  The contract is light: it
checks that a field exists as a key somewhere in a batch, never its type or
value, and it replaces nulls only in fields that exist.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The six fields of an article record, in the order the crawler writes them.
ARTICLE_FIELDS = ("url", "title", "author", "description", "scraped_at", "source")

# Fields a loaded row carries from the raw record: the article fields plus the
# optional ``body`` text that some exporters add.
RECORD_FIELDS = ARTICLE_FIELDS + ("body",)

ARTICLE_STRUCT = StructType([StructField(f, StringType(), True) for f in ARTICLE_FIELDS])

ENVELOPE_SCHEMA = StructType(
    [
        StructField("session_id", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("articles_count", LongType(), True),
        StructField("articles", ArrayType(ARTICLE_STRUCT, True), True),
    ]
)

# Author text the crawler writes when a page names no author.
UNKNOWN_AUTHOR = "By Unknown"


@dataclass(frozen=True)
class ArticleContract:
    """Which fields a load requires and which defaults fill nulls.

    ``required`` fields must be a key of at least one record (the contract
    check); ``critical`` fields are what batch validation additionally demands;
    ``audited`` fields are counted by the null audit.  ``defaults`` maps a field
    to the text that replaces a null; ``source`` has no fixed default because it
    comes from the site that produced the file.
    """

    required: tuple[str, ...] = ("url", "title", "author")
    critical: tuple[str, ...] = ("description", "scraped_at", "source")
    defaults: dict[str, str] = field(
        default_factory=lambda: {"url": "", "title": "", "author": "", "description": ""}
    )
    default_fields: tuple[str, ...] = ("url", "title", "author", "description", "source")
    audited: tuple[str, ...] = ARTICLE_FIELDS

    @property
    def validated(self) -> tuple[str, ...]:
        return self.required + self.critical


DEFAULT_CONTRACT = ArticleContract()
