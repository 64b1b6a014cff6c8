"""A weighted grammar for abusive clauses, composed of five finite-state transducers over word tags.

The first two rewrite insults and threats to ``ATTACK``. The other three weight each attack by its
context in the clause. Every transducer resets to its initial state at the ``END`` of a clause.
"""

from enum import IntEnum
from functools import reduce

from canvass.llm.transducers import Transducer


class Tag(IntEnum):
    """Token categories used by the grammar."""

    OTHER = 0
    END = 1
    QUOTE = 2
    INSULT = 3
    INTENSIFIER = 4
    INTENT = 5
    VIOLENCE = 6
    TARGET = 7
    NEGATION = 8
    REPORT = 9
    ATTACK = 10
    COMMA = 11


# Sentinel token for a line break, which also closes any open quotation.
LINE_END = "/"

# English lexicon for each tag. Training adds insults in any language.
_WORDS_BY_TAG = {
    Tag.END: f". {LINE_END} but however although whereas",
    Tag.COMMA: ",",
    Tag.QUOTE: '"',
    Tag.INSULT: """
        asshole bastard bitch clown coward cretin disgusting dumb dumbass fool freak idiot idiotic
        idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin
        vile worthless
    """,
    Tag.INTENSIFIER: "absolute absolutely bloody complete damn fucking so such total utter very",
    Tag.INTENT: "deserve deserves go gonna going i'll ought shall should wanna want we'll will",
    Tag.VIOLENCE: "beat choke destroy hang hurt kill lynch murder punch shoot stab strangle",
    Tag.TARGET: "he he's her him she she's them they they're you you're your yourself yourselves",
    Tag.NEGATION: "ain't aren't don't hardly isn't never no nobody not wasn't won't wouldn't",
    Tag.REPORT: "alleged called claimed claims quoted reported said says shouted told wrote yelled",
}
TAGS = {word: tag for tag, words in _WORDS_BY_TAG.items() for word in words.split()}

# Scope lengths, in tokens, for intent and negation.
_INTENT_SCOPE, _NEGATION_SCOPE = 4, 4


def build_clause_grammar() -> Transducer:
    """Compose the rules into a single transducer.

    A clause's score is the sum of its attack weights multiplied by the weight of its ``END`` token.
    """
    rules = (
        _insult_rule,
        _threat_rule,
        _negation_rule,
        _reported_speech_rule,
        _target_rule,
    )
    return reduce(
        Transducer.compose, (Transducer.tabulate(rule, 0, len(Tag)) for rule in rules)
    )


def _insult_rule(intensified: int, tag: int) -> tuple[int, int, float]:
    """Rewrite INSULT to ATTACK, with a higher weight directly after an INTENSIFIER."""
    if tag == Tag.INSULT:
        return 0, Tag.ATTACK, 1.5 if intensified else 1.0
    return int(tag == Tag.INTENSIFIER), tag, 1.0


def _threat_rule(state: int | str, tag: int) -> tuple[int | str, int, float]:
    """Emit ATTACK when VIOLENCE within an INTENT scope is immediately followed by a TARGET.

    An integer state is the number of tokens remaining in the intent scope.
    """
    if state == "violent":
        return (0, Tag.ATTACK, 4.0) if tag == Tag.TARGET else _threat_rule(0, tag)
    if state and tag == Tag.VIOLENCE:
        return "violent", tag, 1.0
    return _advance_scope(state, tag, Tag.INTENT, _INTENT_SCOPE), tag, 1.0


def _negation_rule(scope: int, tag: int) -> tuple[int, int, float]:
    """Downweight attacks within the scope of a NEGATION. A COMMA ends the scope."""
    scope = 0 if tag == Tag.COMMA else scope
    weight = 0.1 if scope and tag == Tag.ATTACK else 1.0
    return _advance_scope(scope, tag, Tag.NEGATION, _NEGATION_SCOPE), tag, weight


def _reported_speech_rule(state: int | str, tag: int) -> tuple[int | str, int, float]:
    """Downweight attacks in quotes or after a REPORT verb, since they are reported speech."""
    if tag == Tag.END:
        state = 0
    elif tag == Tag.QUOTE:
        state = 0 if state == "quoted" else "quoted"
    elif tag == Tag.REPORT:
        state = state or "reported"
    return state, tag, 0.2 if state and tag == Tag.ATTACK else 1.0


def _target_rule(named: int, tag: int) -> tuple[int, int, float]:
    """Double the weight of a clause that contains a TARGET at any position."""
    if tag == Tag.END:
        return 0, tag, 2.0 if named else 1.0
    return int(named or tag == Tag.TARGET), tag, 1.0


def _advance_scope(scope: int, tag: int, trigger_tag: Tag, scope_length: int) -> int:
    if tag == trigger_tag:
        return scope_length
    return 0 if tag == Tag.END else max(scope - 1, 0)
