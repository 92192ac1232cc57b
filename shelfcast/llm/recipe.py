"""Training corpus configuration: URL filter rules, domain definitions, mixture weights and shards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.mixing import MixtureConfig

# Each rule is (host, path prefix, action).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Keywords that indicate gambling, adult, pharmacy and advertising sites.
SUSPECT_WORDS = [
    "casino",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "lottery",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "payday",
    "warez",
    "spam",
    "ads",
    "clickbait",
]

# Unlisted sources are treated as web crawl data.
CURATED_SOURCES = {
    "encyclopedias": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7", "src8"),
}

WEIGHTS = {
    "domain": {"web": 5, "books": 3, "encyclopedias": 2},
    "lang": {"en": 8, "de": 3, "fr": 3, "es": 3},
}

SHARDS = range(64)


def domain() -> Column:
    """Return an expression that maps a document's source to its domain."""
    domain_expr = F.lit("web")
    for name, sources in CURATED_SOURCES.items():
        domain_expr = F.when(F.col("source").isin(*sources), name).otherwise(
            domain_expr
        )
    return domain_expr


def build_mixture_config(corpus_share: float, max_epochs: int) -> MixtureConfig:
    """Build the target mixture by domain, then language, then source. Sources are weighted equally."""
    levels = {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}
    return MixtureConfig(
        levels, WEIGHTS, corpus_share=corpus_share, max_epochs=max_epochs
    )
