SELECT split, path, regexp_replace(sentence, '[,?.!\-;:"%“”‘�]', '', 'g') AS sentence
FROM manifests
