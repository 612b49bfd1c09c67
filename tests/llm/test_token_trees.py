import random

from postpulse.llm.encoding import encoder
from postpulse.llm.token_trees import TokenTree, apply_edits, build_trees


def test_counts_follow_random_edits():
    rng, encode = random.Random(3), encoder()
    alphabet = ["word", " ", " ", " ", "\n", "'", "ll", "s", "  ", "12", "é", "!", "\t", "Longer"]
    make = lambda n: "".join(rng.choices(alphabet, k=n))
    for size in (0, 3, 300, 3000):
        text = make(size)
        tree = TokenTree(encode, text)
        assert tree.tokens[-len(tree.tokens) // 2 - 1 if len(tree.tokens) < 2 else 1] == len(encode(text))
        for _ in range(60):
            start, length, new = rng.randint(0, len(text) + 2), rng.randint(0, 30), make(rng.choice([0, 3, 9, 900]))
            tree.edit(start, length, new)
            text = text[:start] + new + text[start + length:]
            assert tree.text == text and tree.tokens[1] == len(encode(text))


def test_inserted_text_is_divided():
    encode = encoder()
    tree = TokenTree(encode, "short text here")
    tree.edit(6, 0, "many more words " * 10_000)
    before = tree.encoded
    tree.edit(80_000, 1, "x")
    assert tree.encoded - before < 2000 and tree.tokens[1] == len(encode(tree.text))
    tree.edit(10, 150_000, "")
    assert tree.tokens[1] == len(encode(tree.text)) and tree.chars[1] == len(tree.text)


def test_encodes_little_again(spark):
    docs = [(1, "many words " * 20_000, "x"), (2, None, "x"), (2, "", "x"), (None, "short", "x")]
    trees = build_trees(spark.createDataFrame(docs, "doc_id long, text string, tokens string"))
    edited = apply_edits(trees.selectExpr(
        "*", "array(named_struct('start', 5000, 'length', 3, 'replacement', 'new'), null) edits")).collect()
    assert len(edited) == 4 and 0 < edited[0].encoded_chars < 3000
    assert edited[0].tokens_after == len(encoder()(edited[0].text))
    assert apply_edits(trees.selectExpr("*", "cast(null as array<struct<start:int,length:int,replacement:string>>) edits")
                       ).where("tokens_before = tokens_after").count() == 4
