"""Synthetic training examples for the PII tagger, generated without manual labelling.

Each corpus excerpt is injected with a synthetic PII value or a non-PII decoy and annotated with the base
patterns. The corpus's own prose and numbers therefore serve as negative examples.
"""

import random
import re

from shelfcast.llm.personal_patterns import find_base_spans
from shelfcast.llm.spans import Span

# Maps each PII kind to (prefix phrases, value templates), both pipe-delimited.
# Placeholders: # is a digit, ^ a capitalised word, ~ a lowercase word and & an uppercase letter.
PII_TEMPLATES = {
    "email": (
        "|write to |Email: ",
        "~@~.com|~.~@~.org|~ [at] ~ [dot] com|~.~ [at] ~ [dot] org|~(at)~.net|~ (at) ~.de",
    ),
    "phone": (
        "|call |Tel. |Phone: |reach me at ",
        "(###) ###-####|###-###-####|###.###.####|1-###-###-####|0## #### ####|0# ## ## ## ##|+## ### #######",
    ),
    "ssn": ("|SSN |SSN: |social security number ", "###-##-####"),
    "birthdate": (
        "born on |born |DOB: |DOB |date of birth: |birthday is ",
        "##/##/19##|19##-##-##|##.##.19##|# ^ 19##|## ^ 19##|^ ##, 19##|^ #, 19##",
    ),
    "name": (
        "Mr. |Mr |Mrs. |Mrs |Ms. |Ms |Dr. |Dr |Prof. |Herr |Frau |Mme |Monsieur |Sr. |Sra. |Dear |Dear Mr. |Name: "
        "|my name is |Regards, |Sincerely, |signed by ",
        "^ ^|^ ^|^|^ &. ^",
    ),
    "address": (
        "|lives at |Address: |ship to ",
        "## ^ Street|### ^ Street|#### ^ Avenue|## ^ Avenue|# ^ Road|### ^ Road|## ^ Lane|#### ^ Drive|### ^ St",
    ),
}
# Hard negatives: values that resemble PII but are not.
DECOY_TEMPLATES = (
    "version #.#.#|v#.##|$###.##|#,###,###|in 19##|19##-19##|at ##:##|##%|pages ###-###|order ########|#.#|####|##"
    "|on ##/##/19##|dated 19##-##-##|on ^ ##, 19##|since ## ^ 19##|on ##.##.19##|ISBN 978-#-###-#####-#|Chapter ## ^"
    "|## ~ ~|### ^ ~|## ^ ^|Dear ~|the name of ^|name ~|signed ~ ~|regards ~|@~|at ^|Dear. ^"
)
DECOY_FRACTION = 0.3


def _fill_template(template: str, rng: random.Random) -> str:
    def random_word() -> str:
        return "".join(
            rng.choice("bdfghklmnprstvw") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    generators = {
        "#": lambda: str(rng.randrange(10)),
        "^": lambda: random_word().title(),
        "~": random_word,
        "&": lambda: random_word()[0].upper(),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )


def inject_synthetic_pii(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert one synthetic PII value or decoy at a word boundary, and return the text and its PII spans."""
    offset = rng.choice(
        [
            0,
            *(
                match.end()
                for match in re.finditer(r"(?<=[^0-9)])\s(?=[^0-9(])", excerpt)
            ),
        ]
    )
    if rng.random() < DECOY_FRACTION:
        text = f"{excerpt[:offset]}{_fill_template(rng.choice(DECOY_TEMPLATES.split('|')), rng)} {excerpt[offset:]}"
        return text, find_base_spans(text)
    # Kinds with more prefixes and templates are sampled more often.
    (kind,) = rng.choices(
        list(PII_TEMPLATES),
        ["|".join(variants).count("|") for variants in PII_TEMPLATES.values()],
    )
    prefix, value = (
        _fill_template(rng.choice(variants.split("|")), rng)
        for variants in PII_TEMPLATES[kind]
    )
    prefix = rng.choice(["", "", "", "\n\n"]) + prefix
    text = (
        excerpt[:offset]
        + prefix
        + value
        + rng.choice([" ", " ", ", ", ". ", "\n", "\n\n"])
        + excerpt[offset:]
    )
    start = offset + len(prefix)
    end = offset + len(prefix) + len(value)
    return text, [
        Span(kind, start, end, False),
        *(s for s in find_base_spans(text) if s.end <= start or s.start >= end),
    ]
