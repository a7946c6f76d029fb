"""Parameters of a trend run, the default stop list and table naming."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Default stop words, in the order the trend model lists them: function words,
# shopping words and audience words that never make a phrase trend on their own.
DEFAULT_STOP_WORDS: tuple[str, ...] = tuple(
    """
    a an the and or but if because as what when where how why who which this that these those then
    just so than such both through about for is of while during to from in out on off over under with
    at by into onto i me my myself we our ours ourselves you your yours he him his she her hers it its
    they them their am are was were be been being have has had having do does did doing buy shop get
    look looking find online store sale cheap discount free shipping price new style fashion collection
    size fit apparel clothing clothes accessories outfit wear item items product men mens women womens
    boy boys girl girls kids baby toddler unisex male female
    """.split()
)


@dataclass(frozen=True)
class TrendConfig:
    """Everything that shapes one trend table.

    lookback_hours: search window, measured back from the run instant.
    attribution_lookback_hours: click and save window, also measured back from the run instant.
    click_out_multiplier, saved_item_multiplier, image_area_multiplier: score weights.
    minimum_token_length: tokens must be strictly longer than this.
    ngrams_n: exact phrase length in words.
    top_k: rows kept in the stored table; top_k_display: rows rendered in the digest.
    title: what the digest header calls the trends.
    """

    lookback_hours: int = 24
    attribution_lookback_hours: int = 48
    click_out_multiplier: int | float = 1
    saved_item_multiplier: int | float = 3
    image_area_multiplier: int | float = 2
    minimum_token_length: int = 2
    ngrams_n: int = 2
    top_k: int = 50
    stop_words: tuple[str, ...] = field(default=DEFAULT_STOP_WORDS)
    top_k_display: int = 10
    title: str = "trending searches"

    def __post_init__(self) -> None:
        if self.ngrams_n < 1:
            raise ValueError("ngrams_n must be at least 1")
        for name in ("lookback_hours", "attribution_lookback_hours", "minimum_token_length", "top_k", "top_k_display"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    def with_(self, **changes) -> "TrendConfig":
        return replace(self, **changes)

    @property
    def integer_weights(self) -> bool:
        return all(
            isinstance(w, int) and not isinstance(w, bool)
            for w in (self.click_out_multiplier, self.saved_item_multiplier, self.image_area_multiplier)
        )

    @property
    def table_name(self) -> str:
        return trends_table_name(self.ngrams_n, self.lookback_hours, self.top_k)


def trends_table_name(n: int, lookback_hours: int, top_k: int) -> str:
    """Name of the stored trend table; parameters other than these three share a name."""
    return f"trends_{n}grams_{lookback_hours}h_top{top_k}"


def lookback_label(hours: int) -> str:
    """Window label used in the digest header: hours up to a day, whole days beyond."""
    return f"{hours} hours" if hours <= 24 else f"{hours // 24} days"
