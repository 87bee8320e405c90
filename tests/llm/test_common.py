from feedloom.llm.common import remembered


def test_only_the_last_memory_is_kept():
    words = remembered(dict)
    words["a"] = 1
    assert remembered(dict) is words
    assert remembered(list, "ab") == ["a", "b"]
    assert remembered(dict) == {}
