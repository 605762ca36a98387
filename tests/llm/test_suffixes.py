import random

from hearth.llm.suffixes import suffix_array


def test_order_equals_sorted_suffixes():
    rng = random.Random(9)
    texts = [[], [1], [2, 2, 2, 2], [1, 2, 1, 2, 1], [3, 1, 2, 3, 1, 2, 3, 1]]
    texts += [[rng.randint(1, k) for _ in range(rng.randint(1, 40))] for k in (1, 2, 3, 8) for _ in range(400)]
    for text in texts:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:]), text
