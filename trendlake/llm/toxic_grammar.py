"""A grammar for detecting abusive clauses, composed from five weighted finite-state transducers.

Each transducer maps an input word class to an output class and an arc weight. Composition feeds one
transducer's output into the next and multiplies their weights. An arc of the composed transducer
that emits ``ABUSE`` or ``THREAT`` completes a match. A clause's weight is the sum of its match
weights.
"""

import functools
from collections.abc import Callable, Hashable
from enum import IntEnum
from typing import NamedTuple

import numpy as np


class Word(IntEnum):
    """Word classes assigned by the lexicon, plus the two output classes that mark a match."""

    OTHER = 0
    FILLER = 1
    PAUSE = 2
    TARGET = 3
    OBJECT = 4
    SPEAKER = 5
    THING = 6
    NEGATION = 7
    REPORT = 8
    INTENT = 9
    HARM = 10
    INSULT = 11
    ABUSE = 12
    THREAT = 13


MATCH_CLASSES = (Word.ABUSE, Word.THREAT)

# The built-in lexicon, with one line each for English, German, French and Spanish. OBJECT is a
# target that precedes its verb, which does not occur in English. FILLER has four extra lines for
# quantifiers and partitives.
LEXICON = {
    Word.FILLER: """
        a an am are be being is was were so such very really just absolute complete total utter
        bin bist ist seid ein eine sehr
        es est suis êtes un une très
        eres soy sois una muy
        all any both each every one some most rest of
        alle beide jeden jede von
        tous toutes chacun chacune de d'entre
        todos todas ambos cada uno de""",
    Word.TARGET: """
        you you're your yourself yourselves he he's him she she's her they they're them
        du dein deine
        tu toi
        tú usted vosotros""",
    Word.OBJECT: """
        dich dir euch
        te vous
        te os""",
    Word.SPEAKER: """
        i i'm i've myself we
        ich wir
        je j'ai
        yo nosotros""",
    Word.THING: """
        it it's this that's
        dies
        c'est
        esto""",
    Word.NEGATION: """
        not no never nobody ain't aren't isn't wasn't weren't don't didn't won't wouldn't
        nicht kein keine nie niemals
        pas jamais
        nunca jamás""",
    Word.REPORT: """
        said says wrote told called claimed alleged quoted shouted yelled testified
        sagte schrieb nannte
        dit écrit
        dijo escribió llamó""",
    Word.INTENT: """
        will shall i'll we'll gonna going wanna want should
        werde werden
        vais allons
        voy vamos""",
    Word.HARM: """
        kill murder hurt shoot stab strangle torture punch
        töte töten erschieße erschießen umbringen
        tuer tuerai frapper
        matar mataré golpear""",
    Word.INSULT: """
        idiot idiots stupid moron morons imbecile dumb loser losers jerk scum pathetic worthless
        dummkopf vollidiot trottel
        abruti crétin imbécile
        idiota imbécil estúpido""",
}

# A word's context window skips fillers and ends at a pause or at the second OTHER word.
_CONTEXT_WINDOW = 2

# Only HARM applies beyond the context window. Its weight is indexed by the number of OTHER words
# before its target, and the last weight applies to all greater distances.
_HARM_DECAY = (1.0, 1.0, 0.5, 0.25, 0.125)

Arc = tuple[Hashable, Word, float]


class Transducer(NamedTuple):
    """A deterministic transducer. ``arc(state, word)`` returns (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Word], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer over state pairs that applies ``first`` and then ``second``."""

    def transition(state: tuple, word: Word) -> Arc:
        first_state, first_output, first_weight = first.arc(state[0], word)
        second_state, second_output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), second_output, first_weight * second_weight

    return Transducer((first.start, second.start), transition)


def _decay_window(window: int, word: Word) -> int:
    return 0 if word == Word.PAUSE else max(window - (word == Word.OTHER), 0)


def _insult_transition(after_insult: bool, word: Word) -> Arc:
    """Emit ``ABUSE`` for an insult, with a higher weight if it directly follows another insult."""
    if word == Word.INSULT:
        return True, Word.ABUSE, 1.25 if after_insult else 1.0
    return False, word, 1.0


class _ThreatState(NamedTuple):
    """Remaining intent and victim windows, plus the distance and severity of untargeted harm."""

    intent: int = 0
    victim: int = 0
    distance: int = 0
    gravity: float = 0.0


def _threat_transition(state: _ThreatState, word: Word) -> Arc:
    """Emit ``THREAT`` for a harm word that is followed by a target or preceded by an object.

    A preceding intent word doubles the weight. The target may appear anywhere before the next pause
    or intent word, and the weight decays with its distance. Downstream transducers receive an
    object as an ordinary target.
    """
    if word in (Word.TARGET, Word.OBJECT) and state.gravity:
        # A distant object may belong to the next verb instead.
        victim_window = (
            _CONTEXT_WINDOW
            if word == Word.OBJECT and state.distance >= _CONTEXT_WINDOW
            else 0
        )
        return (
            _ThreatState(victim=victim_window),
            Word.THREAT,
            state.gravity * _HARM_DECAY[state.distance],
        )
    if word == Word.HARM:
        severity = 3.0 if state.intent else 1.5
        if state.victim:
            return _ThreatState(), Word.THREAT, severity
        return _ThreatState(gravity=severity), word, 1.0
    if word == Word.OBJECT:
        return _ThreatState(state.intent, victim=_CONTEXT_WINDOW), Word.TARGET, 1.0
    if word == Word.INTENT:
        return _ThreatState(_CONTEXT_WINDOW, state.victim), word, 1.0
    if word == Word.PAUSE:
        return _ThreatState(), word, 1.0
    if state.gravity:
        distance = min(state.distance + (word == Word.OTHER), len(_HARM_DECAY) - 1)
        return state._replace(distance=distance), word, 1.0
    return (
        _ThreatState(
            _decay_window(state.intent, word), _decay_window(state.victim, word)
        ),
        word,
        1.0,
    )


def _target_transition(state: tuple[float, int], word: Word) -> Arc:
    """Upweight abuse aimed at another person; downweight abuse aimed at the speaker or a thing."""
    target_weight, window = state
    if word in (Word.TARGET, Word.THREAT):
        return (2.5, _CONTEXT_WINDOW), word, 1.0
    if word in (Word.SPEAKER, Word.THING):
        return (0.6, _CONTEXT_WINDOW), word, 1.0
    window = _decay_window(window, word)
    return (
        (target_weight if window else 1.0, window),
        word,
        target_weight if word == Word.ABUSE else 1.0,
    )


def _negation_transition(state: tuple[int, bool], word: Word) -> Arc:
    """Downweight negated matches. Negated harm stays negated at any distance from its target."""
    window, harm_is_negated = state
    is_negated = (window and word in MATCH_CLASSES) or (
        harm_is_negated and word == Word.THREAT
    )
    if word in (Word.HARM, Word.THREAT, Word.INTENT, Word.PAUSE):
        harm_is_negated = word == Word.HARM and window > 0
    window = _CONTEXT_WINDOW if word == Word.NEGATION else _decay_window(window, word)
    return (window, harm_is_negated), word, 0.05 if is_negated else 1.0


def _reported_speech_transition(state: tuple[bool, bool], word: Word) -> Arc:
    """Downweight matches that follow a reporting verb, unless its subject is the speaker."""
    is_reported, after_speaker = state
    weight = 0.15 if is_reported and word in MATCH_CLASSES else 1.0
    is_reported = is_reported or (word == Word.REPORT and not after_speaker)
    return (is_reported, word == Word.SPEAKER and not is_reported), word, weight


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(_ThreatState(), _threat_transition),
    Transducer((1.0, 0), _target_transition),
    Transducer((0, False), _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


class Grammar(NamedTuple):
    """A transducer compiled to lookup tables indexed by state and word class."""

    next_states: list[list[int]]
    match_weights: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, cascade: tuple[Transducer, ...] = CASCADE) -> "Grammar":
        """Compose the cascade and number its reachable states, with 0 as the start state."""
        transducer = functools.reduce(compose, cascade)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []
        for state in states:
            arcs.append([transducer.arc(state, word) for word in Word])
            for next_state, _, _ in arcs[-1]:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
        return cls(
            [[state_ids[next_state] for next_state, _, _ in row] for row in arcs],
            np.array(
                [
                    [weight * (word in MATCH_CLASSES) for _, word, weight in row]
                    for row in arcs
                ]
            ),
            np.array([[word for _, word, _ in row] for row in arcs]),
        )

    def run(
        self, words: np.ndarray, is_clause_start: np.ndarray, is_after_pause: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match weight and output class for each word in a sequence of clauses."""
        states, state, pause = [], 0, int(Word.PAUSE)
        steps = zip(
            words.tolist(),
            is_clause_start.tolist(),
            is_after_pause.tolist(),
            strict=True,
        )
        for word, starts_clause, follows_pause in steps:
            state = (
                0
                if starts_clause
                else self.next_states[state][pause] if follows_pause else state
            )
            states.append(state)
            state = self.next_states[state][word]
        return self.match_weights[states, words], self.outputs[states, words]
