"""A weighted grammar for abusive clauses, composed of five finite-state transducers over word classes.

The insult and threat transducers tag words as candidate attacks. The negation and reported-speech transducers
down-weight attacks in their scope. The target transducer accepts paths with exactly one attack and weights
them by whether a target is present. A clause's weight is the sum over all accepting paths, so a negated
insult does not cancel a direct insult in the same clause.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from forgelake.llm.transducers import Arc, Transducer

ALPHABET = "word insult suspect harm intent target self negation report quote contrast pause or attack".split()
(
    WORD,
    INSULT,
    SUSPECT,
    HARM,
    INTENT,
    TARGET,
    SELF,
    NEGATION,
    REPORT,
    QUOTE,
    CONTRAST,
    PAUSE,
    OR,
    ATTACK,
) = ALPHABET

# English, German, French and Spanish words for each class. Training adds more insults as well as suspect words,
# which are ambiguous terms that also have benign uses.
_WORDS = {
    INSULT: """
        idiot idiots idiotic moron morons imbecile cretin fool stupid dumb loser losers jerk clown creep scum scumbag
        trash vermin pathetic worthless disgusting bastard asshole bitch dumbass
        dummkopf trottel vollidiot depp versager abschaum arschloch mistkerl widerlich
        imbécile crétin abruti connard connasse salaud salope ordure minable débile
        idiota imbécil estúpido estúpida gilipollas cabrón pendejo escoria asqueroso payaso
    """,
    HARM: """
        kill murder hurt stab shoot strangle torture beat punch burn destroy
        töten umbringen erschießen verprügeln abstechen
        tuer frapper égorger buter tabasser
        matar matarte golpear golpearte apuñalar
    """,
    INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    TARGET: """
        you you're your he he's him she she's her they they're them
        du dich dir ihr euch tu toi te vous tú eres usted ustedes vosotros
    """,
    SELF: "yourself yourselves",
    NEGATION: """
        not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't wouldn't shouldn't
        nicht kein keine nie niemals pas jamais aucun nunca jamás
    """,
    REPORT: """
        said says called wrote writes claimed claims told quoted reported alleged shouted
        sagte nannte schrieb behauptete disait dit traité écrit dijo llamó escribió
    """,
    QUOTE: '" “ ” „ « »',
    CONTRAST: "but however yet aber sondern doch mais pourtant pero sino",
    PAUSE: ", : – —",
    OR: "or nor oder ou ni",
}
LEXICON = {
    word: word_class for word_class, words in _WORDS.items() for word in words.split()
}

_SCOPE_WORDS = 3
_SUSPECT_WEIGHT = 0.5
_HARM_WITHOUT_INTENT_WEIGHT = 0.2
_NEGATED_WEIGHT = 0.15
_REPORTED_WEIGHT = 0.35
_NO_TARGET_WEIGHT = 0.6


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into a single clause grammar."""
    transducers = (
        Transducer.from_rule(ALPHABET, None, _insult_arcs),
        Transducer.from_rule(
            ALPHABET,
            (0, "opening"),
            _threat_arcs,
            lambda state: float(state[1] != "order"),
        ),
        Transducer.from_rule(ALPHABET, (0, False), _negation_arcs),
        Transducer.from_rule(ALPHABET, "own", _reported_speech_arcs),
        Transducer.from_rule(ALPHABET, (False, False), _target_arcs, _final_weight),
    )
    return reduce(Transducer.compose, transducers)


def _insult_arcs(state: None, symbol: str) -> Iterator[Arc]:
    yield state, symbol, 1.0
    if symbol in (INSULT, SUSPECT):
        yield state, ATTACK, 1.0 if symbol == INSULT else _SUSPECT_WEIGHT


def _threat_arcs(state: tuple[int, str], symbol: str) -> Iterator[Arc]:
    """Tag a harm verb as a threat when it closely follows an intent word or starts a self-harm imperative."""
    scope, position = state
    if position == "order" and symbol != SELF:
        return
    remaining_scope = {INTENT: _SCOPE_WORDS, PAUSE: scope}.get(
        symbol, max(scope - 1, 0)
    )
    next_state = remaining_scope, "opening" if symbol in (PAUSE, QUOTE) else "inside"
    yield next_state, TARGET if symbol == SELF else symbol, 1.0
    if symbol == HARM:
        yield next_state, ATTACK, 1.0 if scope else _HARM_WITHOUT_INTENT_WEIGHT
        if position == "opening" and not scope:
            yield (0, "order"), ATTACK, 1 - _HARM_WITHOUT_INTENT_WEIGHT


def _negation_arcs(state: tuple[int, bool], symbol: str) -> Iterator[Arc]:
    """Down-weight attacks in the scope of a negation.

    The scope spans a few words and ends at a pause or contrast, but extends over a list of attacks that starts in it.
    """
    scope, in_list = state
    if in_list and symbol in (PAUSE, OR):
        next_state = 1, True
    else:
        remaining_scope = {NEGATION: _SCOPE_WORDS, CONTRAST: 0, PAUSE: 0}.get(
            symbol, max(scope - 1, 0)
        )
        next_state = remaining_scope, scope > 0 and symbol in (
            ATTACK,
            INSULT,
            SUSPECT,
            HARM,
        )
    yield next_state, symbol, _NEGATED_WEIGHT if symbol == ATTACK and scope else 1.0


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Down-weight attacks inside quotes, or after a reporting verb and up to the next contrast word."""
    if voice == "quoted":
        next_state = "own" if symbol == QUOTE else voice
    else:
        next_state = {QUOTE: "quoted", REPORT: "reported", CONTRAST: "own"}.get(
            symbol, voice
        )
    yield next_state, symbol, (
        _REPORTED_WEIGHT if symbol == ATTACK and voice != "own" else 1.0
    )


def _target_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    has_attack, has_target = state
    if not (has_attack and symbol == ATTACK):
        yield (
            has_attack or symbol == ATTACK,
            has_target or symbol == TARGET,
        ), symbol, 1.0


def _final_weight(state: tuple[bool, bool]) -> float:
    has_attack, has_target = state
    return has_attack * (1.0 if has_target else _NO_TARGET_WEIGHT)
