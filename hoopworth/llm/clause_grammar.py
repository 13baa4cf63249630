"""A grammar for detecting abusive clauses, composed from five weighted finite-state transducers.

Each transducer maps a stream of token classes to another and may emit a symbolic weight, a
:class:`Cue`, on each transition. Composition adds the weights of paired arcs, so a clause's weight is
the sum along its path. Each cue is emitted at most once per clause. Weights remain symbolic in the
composed transducer, so training can assign numeric values without recomposing it.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum, IntFlag, auto
from functools import reduce
from typing import Any, NamedTuple

# Maximum number of content words between an abusive token and its target.
MAX_TARGET_DISTANCE = 2


class Token(IntEnum):
    """Token classes. ``ABUSE`` is output by the first two transducers and consumed by the rest."""

    WORD = 0
    FILLER = auto()
    INSULT = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    ABUSE = auto()


class Cue(IntFlag):
    """Symbolic arc weights, represented as bit flags."""

    NONE = 0
    INSULT = auto()
    THREAT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORTED = auto()


class Transducer(NamedTuple):
    """A deterministic transducer. ``arc`` maps (state, input token) to (next state, output token, weight)."""

    start: Hashable
    arc: Callable[[Any, Token], tuple[Hashable, Token, Cue]]


CLAUSE_TERMINATORS = (Token.CLAUSE_END, Token.LINE_END)

# English words and punctuation by token class. Out-of-vocabulary words default to WORD.
VOCABULARY = {
    Token.INSULT: """
        asshole assholes bastard bastards bitch brainless buffoon clown clowns coward cowards creep cretin
        degenerate despicable dimwit disgusting dumb dumbass filth fool fools freak halfwit idiot idiotic idiots
        imbecile imbeciles jackass jerk loser losers lowlife moron moronic morons pathetic repulsive scum scumbag
        stupid trash vermin vile worthless
    """,
    Token.INTENT: "deserve deserves going gonna hope i'll let's must shall should wanna want we'll will",
    Token.VIOLENCE: """
        beat beaten burn choke destroy die hang hanged harm hurt kill killed lynch murder punch shoot shot
        slaughter stab strangle torture
    """,
    Token.TARGET: "he he's her him she she's them they they're u ur you you're your yourself yourselves",
    Token.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not shouldn't
        wasn't weren't won't wouldn't
    """,
    Token.REPORT: "according alleged called claimed claims quoted reported said says shouted told wrote yelled",
    Token.FILLER: "a all an and are at be ever get is just or really so such that the think to very was were",
    Token.QUOTE: '" “ ” « »',
    Token.PAUSE: ", :",
    Token.CLAUSE_END: ". ! ? ; but however",
}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second`` and combines their weights."""

    def transition(state: tuple, token: Token) -> tuple[tuple, Token, Cue]:
        first_state, first_output, first_weight = first.arc(state[0], token)
        second_state, output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), output, first_weight | second_weight

    return Transducer((first.start, second.start), transition)


def build_transition_table(transducer: Transducer) -> list[list[tuple[int, int]]]:
    """Build a table of (next state id, weight) for each reachable state and token. The start state has id 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append([])
        for token in Token:
            next_state, _, weight = transducer.arc(state, token)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append((state_ids[next_state], int(weight)))
    return table


def build_clause_transducer() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in that order."""
    transducers = (
        Transducer(False, _insult_transition),
        Transducer(("opening", False), _threat_transition),
        Transducer((None, 0), _target_transition),
        _build_scope_transducer(Cue.NEGATION, False, _advance_negation_scope, bool),
        _build_scope_transducer(
            Cue.REPORTED, (False, False), _advance_reported_speech_scope, any
        ),
    )
    return reduce(compose, transducers)


def _insult_transition(charged: bool, token: Token) -> tuple[bool, Token, Cue]:
    """Tag insults as ``ABUSE``. ``charged`` tracks whether the cue was already emitted in this clause."""
    if token == Token.INSULT:
        return True, Token.ABUSE, Cue.NONE if charged else Cue.INSULT
    return charged and token not in CLAUSE_TERMINATORS, token, Cue.NONE


def _threat_transition(
    state: tuple[str, bool], token: Token
) -> tuple[tuple[str, bool], Token, Cue]:
    """Detect threats: a violent verb that follows an intent word, or starts a clause with a person as its object."""
    stage, charged = state
    threat_cue = Cue.NONE if charged else Cue.THREAT
    if token in CLAUSE_TERMINATORS:
        return ("opening", False), token, Cue.NONE
    if token == Token.VIOLENCE and stage == "intent":
        return ("idle", True), Token.ABUSE, threat_cue
    if token == Token.VIOLENCE and stage == "opening":
        return ("command", charged), Token.ABUSE, Cue.NONE
    if token == Token.TARGET and stage == "command":
        return ("idle", True), token, threat_cue
    if token in (Token.VIOLENCE, Token.WORD):
        return ("idle", charged), Token.WORD, Cue.NONE
    return ("intent" if token == Token.INTENT else stage, charged), token, Cue.NONE


def _target_transition(
    state: tuple | None, token: Token
) -> tuple[tuple | None, Token, Cue]:
    """Detect abuse with a person mentioned shortly before or after it. The state is None once the cue is emitted."""
    if token in CLAUSE_TERMINATORS:
        return (None, 0), token, Cue.NONE
    if state is None:
        return None, token, Cue.NONE
    pending_token, gap = state
    if token in (Token.ABUSE, Token.TARGET):
        return (
            ((token, 0), token, Cue.NONE)
            if pending_token in (None, token)
            else (None, token, Cue.TARGET)
        )
    if token == Token.WORD:
        state = (
            (pending_token, gap + 1)
            if pending_token is not None and gap < MAX_TARGET_DISTANCE
            else (None, 0)
        )
    return state, token, Cue.NONE


def _advance_negation_scope(inside: bool, token: Token) -> bool:
    """Update the negation scope, which extends to the next content word or punctuation mark."""
    return (
        token == Token.NEGATION
        or inside
        and token not in (Token.WORD, Token.PAUSE, *CLAUSE_TERMINATORS)
    )


def _advance_reported_speech_scope(
    scope: tuple[bool, bool], token: Token
) -> tuple[bool, bool]:
    """Update the scopes of a reporting verb (to the clause end) and a quotation (to its closing mark or line end)."""
    in_report, in_quote = scope
    in_report = (in_report or token == Token.REPORT) and token not in CLAUSE_TERMINATORS
    return in_report, in_quote != (token == Token.QUOTE) and token != Token.LINE_END


def _build_scope_transducer(
    cue: Cue, start: Hashable, advance: Callable, is_inside: Callable[[Any], bool]
) -> Transducer:
    """Build a transducer that emits ``cue`` at the end of a clause whose abuse is all within ``advance``'s scope."""

    def transition(state: tuple, token: Token) -> tuple[tuple, Token, Cue]:
        scope, all_in_scope = state
        if token in CLAUSE_TERMINATORS:
            return (
                (advance(scope, token), None),
                token,
                cue if all_in_scope else Cue.NONE,
            )
        if token == Token.ABUSE:
            all_in_scope = all_in_scope is not False and is_inside(scope)
        return (advance(scope, token), all_in_scope), token, Cue.NONE

    return Transducer((start, None), transition)
