"""Lexicon and regex labeling functions that provide cheap, noisy toxicity labels."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

WORD_PATTERN = re.compile(r"[^\W\d_]+")
MULTI_HIT_THRESHOLD = 3
HIT_DENSITY_THRESHOLD = 0.01

# Common abusive terms, grouped by category and language.
SEED_LEXICONS = {
    "insults": "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb pathetic repulsive stupid vile worthless",
    "dehumanising": "filth lowlife scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit fuck fucking shit",
    "german": "abschaum arschloch drecksau dummkopf scheisse trottel vollidiot",
    "french": "abruti connard connasse crétin imbécile ordure salaud",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil pendejo",
}
# Regexes for abusive phrases in case-folded text. Each has a literal prefix to speed up the search.
PATTERNS = {
    "name_calling": r"you(?:'re| are) (?:such an? |an? |so )?(?:idiot|stupid|dumb|joke|disgrace)",
    "threat": r"ll (?:kill|hurt|destroy|beat) you\b",
    "self_harm": r"kill yourself\b",
    "dismissal": r"shut (?:up|your mouth)\b",
    "hatred": r"hate you\b",
    "masked_swearing": r"\*(?<=\b[fs].)\*{0,2}(?:c?k|i?t)(?:ing)?\b",
}


@dataclass(frozen=True)
class LabelingFunctions:
    """Labeling functions that fire when a text contains a lexicon word or a regex match.

    Two additional functions check the hit count and hit density across all lexicons.
    """

    lexicons: Mapping[str, frozenset[str]]
    patterns: Mapping[str, re.Pattern]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in the same order as `votes`."""
        return ["several_hits", "dense_hits", *self.lexicons, *self.patterns]

    @cached_property
    def words(self) -> frozenset[str]:
        """The union of all lexicons."""
        return frozenset().union(*self.lexicons.values())

    def votes(self, text: str) -> list[bool]:
        """Return whether each labeling function fires on the full text."""
        casefolded = text.casefold()
        words = WORD_PATTERN.findall(casefolded)
        hits = list(filter(self.words.__contains__, words))
        return [
            len(hits) >= MULTI_HIT_THRESHOLD,
            len(hits) > HIT_DENSITY_THRESHOLD * len(words),
            *(not lexicon.isdisjoint(hits) for lexicon in self.lexicons.values()),
            *(
                pattern.search(casefolded) is not None
                for pattern in self.patterns.values()
            ),
        ]


def build_seed_labeling_functions() -> LabelingFunctions:
    """Build the predefined labeling functions, which require no training."""
    return LabelingFunctions(
        {name: frozenset(words.split()) for name, words in SEED_LEXICONS.items()},
        {name: re.compile(pattern) for name, pattern in PATTERNS.items()},
    )


def extract_distinct_words(text: str) -> set[str]:
    """Return the distinct case-folded alphabetic tokens in `text`."""
    return set(WORD_PATTERN.findall(text.casefold()))
