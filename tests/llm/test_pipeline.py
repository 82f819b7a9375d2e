"""The whole pipeline on a small made-up corpus: each stage's decisions take effect, and clean documents stay."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_each_stage_takes_effect(spark, tables):
    rng = random.Random(13)

    def words(n):
        return [f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}{rng.choice('lmnr')}" for _ in range(n)]

    texts = [" ".join(words(rng.randrange(80, 300))) for _ in range(150)]
    items = [" ".join(words(30)) + "." for _ in range(5)]
    secret = 'password = "Tr4x9kq9vZp7"'
    texts += [f"{texts[3]} and more", texts[4], "too short", None, f"{texts[5][:300]} {items[2]} {texts[6][:300]}",
              f"{' '.join(words(90))} {secret} {' '.join(words(20))}"]
    folder = f"{tables}/corpus"
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(got.keys() & {3, 150}) == len(got.keys() & {4, 151}) == 1
    assert got.keys() - {3, 4, 150, 151} == {*range(150), 155} - {3, 4}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = texts[155].replace("Tr4x9kq9vZp7", "[secret]")
    assert got[155] == library.encode(expected, add_special_tokens=False).ids
    assert got[7] == library.encode(texts[7], add_special_tokens=False).ids
