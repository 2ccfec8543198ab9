-- scan_prompts: request id and input text
SELECT prompt_id, input_dimension FROM prompt_inputs
