"""Every licence rule against texts made up from its own pattern."""

import re
from itertools import product

from address_engine.llm.license_rules import GATES, all_rules


def samples(pattern):
    """Texts that match ``pattern``: every choice between alternatives, without optional parts."""
    pattern = re.sub(r"\(\?: \\S\+\)\{(\d),\d+\}", lambda m: " x" * int(m[1]), pattern)
    pattern = pattern.replace("(?: \\d{4})+", " 2020").replace("\\S+", "x").replace("[cs]", "s")
    while (shorter := re.sub(r"\(\?:[^()]*\)\?|[^()|]\?(?!:)", "", pattern)) != pattern:
        pattern = shorter
    parts = re.split(r"\(\?:([^()]*)\)", pattern)
    # Alternatives outside of groups are whole patterns.
    choices = [p.split("|") if k % 2 or len(parts) == 1 else [p] for k, p in enumerate(parts)]
    return ["".join(c) for c in product(*choices)]


def test_no_gate_keeps_a_rule_from_its_texts():
    for rule in all_rules():
        for text in samples(rule.pattern):
            assert re.fullmatch(rule.pattern, text), (rule.pattern, text)
            assert rule.keyword in text, (rule, text)
            assert any(word in f" {text} " for word in GATES), (rule, text)
