"""A weighted pattern grammar for abusive language that scores clauses rather than words.

A lexicon maps tokens to symbols, which are fed to a single transition table composed from five transducers:

- *insult* tags name-calling, weighted up after an intensifier and down after a possessive;
- *threat* tags a violent verb, with full weight only after a statement of intent;
- *negation* and *reported speech* downweight an attack that is negated, quoted or attributed;
- *target* emits a final weight for each clause, based on whether an attack in it targets a person.

A clause's score is the sum of its attack weights times its final weight. "You are an idiot" scores 2, "idiot" alone 1,
"she said you are an idiot" 0.5, "you are not an idiot" 0.2 and "kill the process" 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick

from tillworks.llm.transducers import Arc, Transducer, compose, tabulate

WORD = "word"
INSULT = "insult"
INTENSIFIER = "intensifier"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
POSSESSIVE = "possessive"
HARM = "harm"
PERSISTENCE = "persistence"
# Attack symbols. A threat targets its grammatical object; the other two target a recently mentioned person.
ABUSE = "abuse"
THREAT = "threat"
ILL_WISH = "ill wish"

# English words and punctuation for each symbol. Insults in other languages are learned from labels.
SEED_WORDS = {
    INSULT: """asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb dumbass fool fools freak
        idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin
        worthless""",
    INTENSIFIER: "absolute bloody complete damn fucking such total utter utterly",
    POSSESSIVE: "his my our their your",
    VIOLENCE: "exterminate hurt kill lynch murder punch shoot slaughter stab strangle torture",
    HARM: "die exterminated hanged killed lynched murdered slaughtered tortured",
    INTENT: "deserve deserves go going gonna hope i'll must shall should wanna want we'll will",
    PERSISTENCE: "till until",
    TARGET: """children everybody everyone family he he's her him immigrants kids men people she she's them they they're
        wife women you you'll you're yourself yourselves""",
    NEGATION: """ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody not shouldn't wasn't
        weren't won't wouldn't""",
    REPORT: "according alleged called calling claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : although because but however",
    STOP: ". ! ?",
}
# A lexicon entry with this suffix is a stem, which matches every longer word that starts with it.
STEM_WILDCARD = "*"

TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)*|[.!?,;:"“”„«»]""")

_ATTACKS = (ABUSE, THREAT, ILL_WISH)
_CLAUSE_ENDS = (PAUSE, STOP)
_ALPHABET = (WORD, *SEED_WORDS, *_ATTACKS)
# In words: the scope of an intent, negation or person mention, and the maximum distance to a violent verb's object.
_REACH, _OBJECT_REACH = 4, 3
_TARGETED_WEIGHT = 2.0


def fold_case(text: str) -> str:
    return text.lower().replace("’", "'")


def _insult_rule(weight: float, symbol: str) -> Arc:
    if symbol == INSULT:
        return Arc(1.0, ABUSE, weight)
    return Arc({INTENSIFIER: 1.5, POSSESSIVE: 0.25}.get(symbol, 1.0), symbol)


def _threat_rule(reach: int, symbol: str) -> Arc:
    if symbol in (VIOLENCE, HARM):
        return Arc(
            reach, THREAT if symbol == VIOLENCE else ILL_WISH, 1.0 if reach else 0.2
        )
    return Arc(_update_scope(reach, symbol, INTENT, PERSISTENCE), symbol)


def _negation_rule(reach: int, symbol: str) -> Arc:
    if symbol in _ATTACKS:
        return Arc(reach, symbol, 0.1 if reach else 1.0)
    return Arc(
        0 if symbol == PERSISTENCE else _update_scope(reach, symbol, NEGATION), symbol
    )


def _update_scope(reach: int, symbol: str, *triggers: str) -> int:
    if symbol in triggers:
        return _REACH
    return 0 if symbol in _CLAUSE_ENDS else max(reach - 1, 0)


def _reported_speech_rule(state: tuple[bool, bool], symbol: str) -> Arc:
    quoted, attributed = state
    weight = 0.25 if symbol in _ATTACKS and (quoted or attributed) else 1.0
    return Arc(
        (
            quoted != (symbol == QUOTE),
            symbol == REPORT or attributed and symbol != STOP,
        ),
        symbol,
        weight,
    )


def _target_rule(state: tuple[float, int, int], symbol: str) -> Arc:
    weight, person_scope, verb_scope = state
    if symbol in _CLAUSE_ENDS:
        return Arc((0.0, 0, 0), symbol, weight)
    if (
        weight == _TARGETED_WEIGHT
        or (symbol in (ABUSE, ILL_WISH) and person_scope)
        or (symbol == TARGET and verb_scope)
    ):
        return Arc((_TARGETED_WEIGHT, 0, 0), symbol)
    verb_scope = _OBJECT_REACH if symbol == THREAT else max(verb_scope - 1, 0)
    # Name-calling is abusive on its own, but violence only counts as a threat when it targets a person.
    return Arc(
        (
            max(weight, float(symbol == ABUSE)),
            _update_scope(person_scope, symbol, TARGET),
            verb_scope,
        ),
        symbol,
    )


def build_transducers() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    start_states = {
        _insult_rule: 1.0,
        _threat_rule: 0,
        _negation_rule: 0,
        _reported_speech_rule: (False, False),
        _target_rule: (0.0, 0, 0),
    }
    return [
        tabulate(rule, start_state, _ALPHABET)
        for rule, start_state in start_states.items()
    ]


class Clause(NamedTuple):
    score: float
    text: str


class Grammar:
    """The composed transducer with its lexicon. ``insults`` adds words and stems, with weights up to 1."""

    def __init__(self, insults: Mapping[str, float] | None = None) -> None:
        insults = insults or {}
        self._table = compose(*build_transducers())
        self._stems = {
            entry[:-1]: weight
            for entry, weight in insults.items()
            if entry.endswith(STEM_WILDCARD)
        }
        self._stem_lengths = sorted({len(stem) for stem in self._stems})
        self._learned = {
            entry: weight
            for entry, weight in insults.items()
            if not entry.endswith(STEM_WILDCARD)
        }
        self._symbols = {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self._attack_finder = ahocorasick.Automaton()
        for word in [
            *" ".join(
                SEED_WORDS[symbol] for symbol in (INSULT, VIOLENCE, HARM)
            ).split(),
            *self._learned,
        ]:
            self._attack_finder.add_word(word, (len(word), False))
        for stem in self._stems:
            self._attack_finder.add_word(stem, (len(stem), True))
        self._attack_finder.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield every clause in the text with a positive score. Quotation and sentence state resets on each line."""
        for line in self._lines_with_attacks(fold_case(text)):
            tokens = TOKEN_PATTERN.findall(line)
            state, attack_score, clause_start = 0, 0.0, 0
            for position, token in enumerate([*tokens, "."]):
                symbol, strength = self._look_up(token)
                state, output, weight = self._table[state][symbol]
                if output in _ATTACKS:
                    attack_score += strength * weight
                elif output in _CLAUSE_ENDS:
                    if attack_score * weight:
                        yield Clause(
                            attack_score * weight,
                            " ".join(tokens[clause_start:position]),
                        )
                    attack_score, clause_start = 0.0, position + 1

    def _look_up(self, token: str) -> tuple[str, float]:
        if symbol := self._symbols.get(token):
            return symbol, 1.0
        strength = self._learned.get(token, 0.0)
        for length in self._stem_lengths:
            if length < len(token):
                strength = max(strength, self._stems.get(token[:length], 0.0))
        return INSULT if strength else WORD, strength

    def _lines_with_attacks(self, text: str) -> Iterator[str]:
        """Yield the lines that contain an attack word. Other lines always score 0, so they can skip tokenization."""
        line_end = -1
        for match_end, (length, is_stem) in self._attack_finder.iter(text):
            starts_word = match_end < length or not text[match_end - length].isalnum()
            if (
                match_end > line_end
                and starts_word
                and (is_stem or not text[match_end + 1 : match_end + 2].isalnum())
            ):
                line_end = text.find("\n", match_end) % (len(text) + 1)
                yield text[text.rfind("\n", 0, match_end) + 1 : line_end]
