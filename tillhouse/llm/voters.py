"""Cheap, noisy labeling functions for toxic text. Each one either fires on a text or abstains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.terms import TermCounts, count_terms

# Common abusive English terms by category. Lexicons for other languages are mined from labels or passed by the caller.
LEXICONS = {
    "stupidity": "cretin dimwit dumb halfwit idiot* imbecile moron* stupid*".split(),
    "contempt": "clown clowns loser losers pathetic useless worthless".split(),
    "disgust": "disgusting filth* garbage scum* trash vermin vile".split(),
    "profanity": "asshole assholes bastard* bitch* bullshit cunt fuck* shit* wanker".split(),
}

# RE2 patterns for personal attacks, threats, dismissals, and swear words with masked letters.
PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)? (?:such |just |all )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|liar|scum)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy|find) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you|i hate you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#]{1,2}c?k|f[*#]{3}|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}

_FALSE_POSITIVE_COST = 2
_LEAST_GAIN, _LEAST_SHARE = 3, 0.005


@dataclass(frozen=True)
class LabelingFunctions:
    """A set of labeling functions: lexicons fire on any of their terms, and regex patterns fire on any match."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask for each text, with bit ``i`` set if labeling function ``i`` fires."""
        terms = self.terms
        matrix, _ = count_terms(texts, pa.array(terms, pa.string()))
        votes = [
            matrix.per_text(np.isin(terms, lexicon)[matrix.terms]) > 0
            for lexicon in self.lexicons.values()
        ]
        votes += [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in self.patterns.values()
        ]
        return sum(
            (np.asarray(matches) << bit for bit, matches in enumerate(votes)),
            np.zeros(len(texts), np.int64),
        )


def mine_lexicons(
    matrix: TermCounts, labels: np.ndarray, vocabulary: Sequence[str], limit: int
) -> dict[str, list[str]]:
    """Mine up to ``limit`` disjoint lexicons, each covering many toxic texts and few clean ones.

    Each lexicon is built greedily by adding the term with the highest marginal coverage gain. This skips the many
    words that only co-occur with toxicity, since their texts are soon covered by the terms that are actually toxic.
    """
    rewards = np.where(labels >= 0.5, 1, -_FALSE_POSITIVE_COST)
    min_gain = max(_LEAST_GAIN, _LEAST_SHARE * labels.sum())
    unused = np.ones(len(vocabulary), bool)
    lexicons = {}
    for lexicon_id in range(1, limit + 1):
        remaining_rewards = rewards.copy()
        selected_terms = []
        while unused.any():
            gains = (
                np.bincount(
                    matrix.terms, remaining_rewards[matrix.texts], len(vocabulary)
                )
                * unused
            )
            best = gains.argmax()
            if gains[best] < min_gain:
                break
            selected_terms.append(vocabulary[best])
            unused[best], remaining_rewards[matrix.texts[matrix.terms == best]] = (
                False,
                0,
            )
        if selected_terms:
            lexicons[f"mined_{lexicon_id}"] = selected_terms
    return lexicons
