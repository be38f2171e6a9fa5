"""Lexicon and regex labelling functions that each label a text as toxic or abstain."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common abusive English terms, by category. A trailing * matches any suffix.
LEXICONS = {
    "insults": (
        "clown cretin* dimwit* dumb fool fools idiot* imbecile* jerk jerks loser losers "
        "moron* stupid"
    ).split(),
    "contempt": "despicable disgusting hideous pathetic repulsive revolting vile worthless".split(),
    "dehumanising": "degenerates filth lowlife* parasites scum* subhuman* trash vermin".split(),
    "profanity": "arsehole* asshole* bastard* bitch* bullshit dickhead* fuck* shit shitty".split(),
}

# Patterns for typically hostile phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|an utter|a total)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you|screw you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|strangle|punch) (?:you|yourself)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*#$]{2}hole)",
    "shouting": r"[A-Z]{3,}!* [A-Z]{3,}!* [A-Z]{3,}!",
}

# Minimum matches across all lexicons, as (absolute count, fraction of the word count).
ABUSE_THRESHOLDS = {"repeated_abuse": (2, 0.003), "dense_abuse": (2, 0.01)}

_TEXT_BATCH_SIZE = 512


@dataclass(frozen=True)
class LabellingFunctions:
    """Labelling functions that fire on a lexicon term, a regex match or an abuse threshold."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *ABUSE_THRESHOLDS, *self.patterns]

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, with one bit per labelling function in ``names`` order."""
        mask_by_term: dict[str, int] = {}
        for bit, terms in enumerate(self.lexicons.values()):
            for term in terms:
                mask_by_term[term] = mask_by_term.get(term, 0) | 1 << bit
        term_masks = np.array(list(mask_by_term.values()), dtype=np.int64)
        votes = np.zeros(len(texts), dtype=np.int64)
        for row, (matches, word_count) in enumerate(
            find_terms(texts, list(mask_by_term))
        ):
            votes[row] = np.bitwise_or.reduce(term_masks[matches])
            for bit, (min_count, min_ratio) in enumerate(
                ABUSE_THRESHOLDS.values(), len(self.lexicons)
            ):
                votes[row] |= (
                    len(matches) >= max(min_count, min_ratio * word_count)
                ) << bit
        for bit, pattern in enumerate(
            self.patterns.values(), len(self.lexicons) + len(ABUSE_THRESHOLDS)
        ):
            is_match = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes[is_match.to_numpy(zero_copy_only=False)] |= 1 << bit
        return pa.array(votes)


def find_terms(
    texts: pa.Array, terms: Sequence[str]
) -> Iterator[tuple[list[int], int]]:
    """Scan each full text and yield the term index of every match and an approximate word count."""
    automaton = ahocorasick.Automaton()
    for term_index, term in enumerate(terms):
        automaton.add_word(to_search_key(term), term_index)
    automaton.make_automaton()
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        lowercased = pc.utf8_lower(texts.slice(start, _TEXT_BATCH_SIZE).fill_null(""))
        for text in pc.replace_substring_regex(
            lowercased, r"[^\pL\pM\pN ]+ ?", " "
        ).to_pylist():
            matches = automaton.iter(f" {text} ") if terms else ()
            yield [term_index for _, term_index in matches], text.count(" ") + 1


def to_search_key(term: str) -> str:
    """Pad a term with spaces to match whole words in normalised text, or prefixes if it ends in *."""
    return f" {term[:-1]}" if term.endswith("*") else f" {term} "
