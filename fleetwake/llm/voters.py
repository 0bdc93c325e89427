"""Labeling functions: cheap, noisy heuristics that either label a text as toxic or abstain."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lexicon:
    """Fires when a text has at least ``min_hits`` term matches and ``min_share`` matches per word.

    A term is a lowercase word, or a prefix of four to seven letters followed by ``*``.
    """

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_share: float = 0.0


@dataclass(frozen=True)
class Pattern:
    """Fires when a text contains a match for an RE2 regular expression."""

    name: str
    expression: str


LabelingFunction = Lexicon | Pattern

# Common abusive terms in English.
INSULTS = tuple(
    "clown creep cretin fool freak idiot idiots imbecile jerk loser losers moron scum".split()
)
CONTEMPT = tuple(
    "disgusting dumb filthy garbage pathetic stupid trash ugly useless vile worthless".split()
)
PROFANITY = tuple("asshole bastard bitch bullshit crap damn fuck fuck* shit".split())

SEED_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon("insult", INSULTS),
    Lexicon("contempt", CONTEMPT),
    Lexicon("profanity", PROFANITY),
    Lexicon("repeated_abuse", INSULTS + CONTEMPT + PROFANITY, min_hits=2),
    Pattern(
        "name_calling",
        rf"(?i)\byou(?:'re| are)? (?:an? )?(?:{'|'.join(INSULTS + CONTEMPT)})",
    ),
    Pattern("threat", r"(?i)\b(?:(?:kill|hurt|hate) you|shut up|go to hell|drop dead)"),
    Pattern("masked_word", r"\b[A-Za-z]{1,2}[*#@$]{1,3}[a-z]{1,3}\b"),
    Pattern("shouting", r"[A-Z]{4}!!!"),
)
