"""Labeling functions for toxicity: lexicons and regexes that each vote toxic or abstain."""

import re
from collections.abc import Mapping

# Common abusive words, by category or language. The accuracy of each lexicon is learned.
LEXICONS = {
    "insults": "idiot idiots idiotic moron morons imbecile cretin stupid dumb dumbass loser losers",
    "contempt": "scum scumbag vermin filth worthless pathetic disgusting vile despicable",
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard cunt dickhead",
    "violence": "kill murder strangle stab lynch",
    "german": "arschloch dummkopf vollidiot abschaum schlampe wichser hurensohn",
    "french": "connard connasse salaud salope abruti crétin imbécile enculé",
    "spanish": "idiota estúpido imbécil gilipollas cabrón pendejo escoria",
}

# Phrases and punctuation associated with abuse, matched against lowercased text.
PATTERNS = {
    "name_calling": r"you(?<!\wyou)(?: are|'re) (?:such|nothing but|a complete|an utter|a total)\b",
    "dismissal": r" (?:shut up|go to hell|get lost|screw you|piss off)\b",
    "threat": r" (?:kill yourself|i(?: will|'ll) (?:kill|hurt|find) you|you deserve to die)\b",
    "masked_word": r"\*(?<=[a-z]\*)\*{0,3}[a-z]",
    "exclamations": r"!!!",
}

# Word prefixes of these lengths are also terms, so that inflected forms share a feature.
_STEM_LENGTHS = (5, 7)

_ASCII_TO_SPACE = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256))
_OTHER_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


def extract_terms(text: bytes) -> set[str]:
    """Return the distinct lowercased words of a text, plus their stems suffixed with `*`."""
    cleaned = text.translate(_ASCII_TO_SPACE).decode(errors="replace").lower()
    words = set(
        (cleaned if cleaned.isascii() else _OTHER_PUNCTUATION.sub(" ", cleaned)).split()
    )
    return words | {
        word[:n] + "*" for n in _STEM_LENGTHS for word in words if len(word) >= n
    }


class LabelingFunctions:
    """Applies the fixed lexicons, any extra lexicons, and the regex patterns to a text."""

    def __init__(self, extra_lexicons: Mapping[str, frozenset[str]]):
        fixed_lexicons = {
            name: frozenset(words.split()) for name, words in LEXICONS.items()
        }
        self.lexicons = {**fixed_lexicons, **extra_lexicons}
        self.names = [*self.lexicons, *PATTERNS]
        self._patterns = [re.compile(pattern.encode()) for pattern in PATTERNS.values()]

    def ballot(self, text: bytes) -> int:
        """Return the votes on the full text as a bitmask: bit n is set if `names[n]` matches."""
        terms = extract_terms(text)
        lowercased = b" " + text.lower().replace(b"\n", b" ")
        votes = [not terms.isdisjoint(lexicon) for lexicon in self.lexicons.values()]
        votes += [pattern.search(lowercased) is not None for pattern in self._patterns]
        return sum(vote << bit for bit, vote in enumerate(votes))
