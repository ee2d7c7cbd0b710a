"""The client of a chat-completions endpoint, without a network."""

import io
import json
import urllib.request

from voclens.operators.labelling import ChatCompletionsBackend


def test_request_and_reply(monkeypatch):
    sent = []

    def answer(request, timeout):
        sent.append((request, timeout))
        return io.BytesIO(json.dumps({"choices": [{"message": {"content": "réponse"}}]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setenv("MADE_UP_KEY", "not-a-real-key")
    complete = ChatCompletionsBackend("https://model.invalid/v1/", "some-model", "MADE_UP_KEY", timeout_seconds=7)()
    assert complete("Étiquette", {}) == "réponse"
    request, timeout = sent[0]
    assert (request.full_url, timeout) == ("https://model.invalid/v1/chat/completions", 7)
    assert request.get_header("Authorization") == "Bearer not-a-real-key"
    body = json.loads(request.data)
    assert body["model"] == "some-model" and body["messages"] == [{"role": "user", "content": "Étiquette"}]
