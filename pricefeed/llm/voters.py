"""Cheap, noisy labeling functions for toxicity, based on lexicons and regexes. Each either fires or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricefeed.llm.terms import STEM_LENGTHS, TermCounts, count_terms

# A term is dense in a text if it occurs at least once per this many words.
MAX_WORDS_PER_OCCURRENCE = 250

# Minimum number of toxic matches and minimum precision for a mined term, measured on examples not yet covered.
MIN_SUPPORT = 3
MIN_PRECISION = 0.8


@dataclass(frozen=True)
class LabelingFunction:
    """Rule that fires if a text matches `pattern` or contains any of `terms`. With `dense`, only dense terms count."""

    name: str
    terms: tuple[str, ...] = ()
    dense: bool = False
    pattern: str | None = None


# English lexicons and regexes for insults, contempt, profanity, threats and other common forms of abuse.
INSULTS = tuple(
    "clown cretin* dumb* fool idiot* imbecil* jerk loser losers moron* stupid*".split()
)
CONTEMPT = tuple(
    "disgust* filth* garbage pathetic repulsive scum* trash useless vermin vile worthless".split()
)
PROFANITY = tuple("asshole* bastard* bitch* crap fuck* shit* slut* whore*".split())
SEED_LABELING_FUNCTIONS = (
    LabelingFunction("insults", INSULTS),
    LabelingFunction("contempt", CONTEMPT),
    LabelingFunction("profanity", PROFANITY),
    LabelingFunction("dense abuse", INSULTS + CONTEMPT + PROFANITY, dense=True),
    LabelingFunction(
        "name calling",
        pattern=r"(?i)\byou(?: are|'re)? (?:such |so )?(?:an? )?(?:idiot|stupid|dumb|ugly|joke|waste)",
    ),
    LabelingFunction(
        "threats",
        pattern=r"(?i)\b(?:kill yourself|(?:kill|hurt|hate) you|go to hell|shut up|drop dead)\b",
    ),
    LabelingFunction(
        "masked profanity",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    ),
    LabelingFunction("shouting", pattern=r"[A-Z]{3,} [A-Z]{3,}!{2,}"),
)


def apply_labeling_functions(
    texts: pa.Array, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return a bitmask per text, with bit k set if labeling function k fires."""
    terms = sorted({term for lf in labeling_functions for term in lf.terms})
    term_counts = count_terms(texts, terms)
    is_dense = _is_dense(term_counts)
    votes = np.zeros(len(texts), np.int64)
    for bit, lf in enumerate(labeling_functions):
        if lf.pattern:
            matches = (
                pc.match_substring_regex(texts, lf.pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        else:
            matches = term_counts.rows[
                np.isin(terms, lf.terms)[term_counts.terms]
                & (is_dense | (not lf.dense))
            ]
        votes[matches] |= 1 << bit
    return votes


def _is_dense(term_counts: TermCounts) -> np.ndarray:
    return (
        term_counts.counts * MAX_WORDS_PER_OCCURRENCE
        >= term_counts.n_words[term_counts.rows]
    )


def mine_labeling_functions(
    candidates: Sequence[str], term_counts: TermCounts, labels: np.ndarray
) -> list[LabelingFunction]:
    """Mine lexicons for languages the seeds do not cover: plain and dense, for whole words and each stem length."""
    stem_lengths = np.array(
        [len(term) - 1 if term.endswith("*") else 0 for term in candidates], int
    )
    labeling_functions = []
    for stem_length in (0, *STEM_LENGTHS):
        for dense in (False, True):
            is_eligible = (stem_lengths[term_counts.terms] == stem_length) & (
                _is_dense(term_counts) | (not dense)
            )
            if selected_terms := _greedy_set_cover(
                term_counts.rows[is_eligible], term_counts.terms[is_eligible], labels
            ):
                name = ("dense " if dense else "") + (
                    f"mined stems of {stem_length}" if stem_length else "mined words"
                )
                labeling_functions.append(
                    LabelingFunction(
                        name, tuple(candidates[term] for term in selected_terms), dense
                    )
                )
    return labeling_functions


def _greedy_set_cover(
    rows: np.ndarray, terms: np.ndarray, labels: np.ndarray
) -> list[int]:
    """Select terms greedily, scoring each on the examples not covered by previously selected terms.

    This excludes words that only co-occur with abusive terms, for example in duplicates of one toxic text.
    """
    selected_terms = []
    while len(rows):
        toxic_counts = np.bincount(terms, labels[rows])
        total_counts = np.bincount(terms)
        gains = np.where(toxic_counts >= MIN_PRECISION * total_counts, toxic_counts, 0)
        if gains.max() < MIN_SUPPORT:
            break
        selected_terms.append(int(gains.argmax()))
        is_uncovered = ~np.isin(rows, rows[terms == selected_terms[-1]])
        rows = rows[is_uncovered]
        terms = terms[is_uncovered]
    return selected_terms
